SELECT CASE WHEN _rescued_data IS NOT NULL THEN 'rescued'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN transaction_id IS NULL THEN 'no_key' END AS reason,
       * EXCLUDE (committed_at)
FROM fact_bronze
WHERE reason IS NOT NULL
