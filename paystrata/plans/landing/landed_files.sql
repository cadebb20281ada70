SELECT 'fact' AS feed, * FROM fact_landing UNION ALL SELECT 'dim', * FROM dim_landing
