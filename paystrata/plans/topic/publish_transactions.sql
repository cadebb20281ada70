SELECT 'transactions' AS topic, transaction_id::VARCHAR AS msg_key,
       to_json(struct_pack(customer_id, month, category, payment_type, spend, transaction_id))::VARCHAR AS msg_value
FROM fact_bronze
WHERE _rescued_data IS NULL
