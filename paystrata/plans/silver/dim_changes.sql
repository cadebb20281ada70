-- The bronze customer rows that can be applied to silver.
SELECT * EXCLUDE (_rescued_data) FROM dim_bronze WHERE _rescued_data IS NULL AND customer_id IS NOT NULL
