WITH both_feeds AS (
    SELECT 'fact' AS feed, _rescued_data, load_time FROM fact_bronze
    UNION ALL
    SELECT 'dim', _rescued_data, load_time FROM dim_bronze
)
SELECT feed || '_transactions_bronze' AS table_name, _rescued_data AS rescued_data, load_time,
       'open' AS issue_status
FROM both_feeds
WHERE _rescued_data IS NOT NULL
