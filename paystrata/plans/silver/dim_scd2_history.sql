-- uses: customer_states
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id ORDER BY load_time) - row_number() OVER (
               PARTITION BY customer_id, city, occupation, marital_status ORDER BY load_time) AS run
    FROM customer_states
), runs AS (
    SELECT * EXCLUDE (load_time, run), min(load_time) OVER one_run AS valid_from
    FROM numbered
    WINDOW one_run AS (PARTITION BY customer_id, city, occupation, marital_status, run)
    QUALIFY load_time = max(load_time) OVER one_run
)
SELECT *, lead(valid_from) OVER by_time AS valid_to, lead(valid_from) OVER by_time IS NULL AS is_current
FROM runs
WINDOW by_time AS (PARTITION BY customer_id ORDER BY valid_from)
