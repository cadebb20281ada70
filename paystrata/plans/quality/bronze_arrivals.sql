-- The rows of both bronze tables with their key as text.
SELECT 'fact_bronze' AS table_name, transaction_id::VARCHAR AS key_value, customer_id, _rescued_data, load_time,
       committed_at
FROM fact_bronze
UNION ALL
SELECT 'dim_bronze', customer_id, customer_id, _rescued_data, load_time, committed_at FROM dim_bronze
