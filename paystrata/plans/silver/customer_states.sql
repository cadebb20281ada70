-- uses: dim_changes
SELECT * EXCLUDE (committed_at)
FROM dim_changes
QUALIFY row_number() OVER (
    PARTITION BY customer_id, load_time
    ORDER BY age_group DESC NULLS LAST, city DESC NULLS LAST, occupation DESC NULLS LAST,
             gender DESC NULLS LAST, marital_status DESC NULLS LAST, avg_income DESC NULLS LAST) = 1
