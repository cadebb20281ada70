-- uses: dim_changes
SELECT * EXCLUDE (committed_at, recent),
       CASE WHEN bool_and(recent) OVER (PARTITION BY customer_id) THEN 'inserted'
            WHEN NOT bool_or(recent) OVER (PARTITION BY customer_id) THEN 'untouched'
            WHEN recent THEN 'updated'
            ELSE 'stale' END AS action
FROM (SELECT *, committed_at >= TIMESTAMP '2024-03-01' AS recent FROM dim_changes)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY load_time DESC, age_group DESC NULLS LAST, city DESC NULLS LAST, occupation DESC NULLS LAST,
             gender DESC NULLS LAST, marital_status DESC NULLS LAST, avg_income DESC NULLS LAST, recent) = 1
