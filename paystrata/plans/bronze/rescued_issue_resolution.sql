WITH bronze AS (
    SELECT 'fact_transactions_bronze' AS table_name, transaction_id::VARCHAR AS key_value, customer_id,
           _rescued_data AS rescued_data, load_time
    FROM fact_bronze
    UNION ALL
    SELECT 'dim_transactions_bronze', customer_id, customer_id, _rescued_data, load_time FROM dim_bronze
), clean AS (
    SELECT table_name, key_value, list(load_time) AS loads FROM bronze
    WHERE rescued_data IS NULL AND customer_id IS NOT NULL
    GROUP BY ALL
), issues AS (
    SELECT *, list_min([arrival FOR arrival IN loads IF arrival >= load_time]) AS resolved_at
    FROM bronze LEFT JOIN clean USING (table_name, key_value)
    WHERE rescued_data IS NOT NULL
)
SELECT table_name, key_value, rescued_data, load_time,
       CASE WHEN resolved_at IS NULL THEN 'open' ELSE 'resolved' END AS issue_status, resolved_at,
       CASE WHEN resolved_at IS NOT NULL THEN NULL WHEN key_value IS NULL THEN 'unknown'
            WHEN loads IS NOT NULL THEN 'stale' ELSE 'missing' END AS impact
FROM issues
