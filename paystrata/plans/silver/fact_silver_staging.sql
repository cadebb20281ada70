SELECT customer_id, month AS transaction_month, category, payment_type, spend, transaction_id, load_time
FROM fact_bronze
WHERE _rescued_data IS NULL AND customer_id IS NOT NULL
