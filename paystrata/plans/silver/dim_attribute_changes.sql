-- uses: customer_states
WITH cells AS (
    SELECT customer_id, load_time AS changed_at,
           unnest(['age_group', 'city', 'occupation', 'gender', 'marital_status', 'avg_income']) AS attribute,
           unnest([age_group, city, occupation, gender, marital_status, avg_income::VARCHAR]) AS new_value
    FROM customer_states
)
SELECT customer_id, changed_at, attribute, lag(new_value) OVER by_time AS old_value, new_value
FROM cells
WINDOW by_time AS (PARTITION BY customer_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER by_time > 1 AND old_value IS DISTINCT FROM new_value
