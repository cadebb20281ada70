-- uses: timed_events
WITH runs AS (
    SELECT load_id, min(env) AS env, first(flow_name ORDER BY env, flow_name) AS flow_name,
           min(log_time) FILTER (kind = 'started') AS started_at,
           max(log_time) FILTER (kind IN ('completed', 'failed')) AS ended_at,
           first(kind ORDER BY log_time DESC, kind DESC) FILTER (kind IN ('completed', 'failed')) AS last_end,
           count(*) FILTER (kind = 'copy_error') AS copy_errors,
           count(DISTINCT source_file_name) FILTER (kind = 'copy_error') AS failed_files
    FROM timed_events
    GROUP BY load_id
)
SELECT load_id, env, flow_name, started_at, ended_at, coalesce(last_end, 'open') AS outcome,
       floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms, copy_errors, failed_files
FROM runs
