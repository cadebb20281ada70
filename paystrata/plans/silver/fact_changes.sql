-- The bronze transactions that can be applied to silver.
SELECT transaction_id, customer_id, month AS transaction_month, category, payment_type, spend, load_time,
       committed_at
FROM fact_bronze
WHERE _rescued_data IS NULL AND customer_id IS NOT NULL AND transaction_id IS NOT NULL
