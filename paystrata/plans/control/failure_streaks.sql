-- uses: timed_events
WITH ends AS (
    SELECT * FROM timed_events
    WHERE kind IN ('completed', 'failed')
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY log_time DESC, kind DESC, env DESC, flow_name DESC) = 1
), numbered AS (
    SELECT *, count(*) FILTER (kind = 'completed') OVER in_order AS successes,
           lead(log_time) OVER in_order AS next_end
    FROM ends
    WINDOW in_order AS (PARTITION BY env, flow_name ORDER BY log_time, load_id)
)
SELECT env, flow_name, first(load_id ORDER BY log_time, load_id) AS first_load_id, count(*) AS failed_runs,
       min(log_time) AS first_failed_at, max(log_time) AS last_failed_at,
       last(next_end ORDER BY log_time, load_id) AS recovered_at
FROM numbered
WHERE kind = 'failed'
GROUP BY env, flow_name, successes
