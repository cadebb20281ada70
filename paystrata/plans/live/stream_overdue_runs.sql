-- uses: timed_events
WITH starts AS (
    SELECT load_id, env, flow_name, log_time AS started_at
    FROM timed_events
    WHERE kind = 'started'
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY log_time, env, flow_name) = 1
), ends AS (
    SELECT load_id, min(log_time) AS first_end_at
    FROM timed_events
    WHERE kind IN ('completed', 'failed')
    GROUP BY load_id
)
SELECT * FROM starts LEFT JOIN ends USING (load_id)
WHERE first_end_at IS NULL OR first_end_at > started_at + INTERVAL 2 HOUR
