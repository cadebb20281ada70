-- uses: timed_events
WITH ends AS (
    SELECT * FROM timed_events
    WHERE kind IN ('completed', 'failed')
    QUALIFY row_number() OVER (
        PARTITION BY load_id ORDER BY log_time DESC, kind DESC, env DESC, job_id DESC NULLS LAST) = 1
), starts AS (
    SELECT load_id, min(log_time) AS started_at FROM timed_events WHERE kind = 'started' GROUP BY load_id
), days AS (
    SELECT env, job_id, (log_time + INTERVAL 330 MINUTE)::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (kind = 'failed') AS failed_runs,
           list_sort(list(floor((epoch_us(log_time) - epoch_us(started_at)) / 1000)::BIGINT)
                     FILTER (started_at IS NOT NULL)) AS durations
    FROM ends LEFT JOIN starts USING (load_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), failed_runs / runs AS failure_rate,
       durations[(len(durations) + 1) // 2] AS median_ms, durations[(95 * len(durations) + 99) // 100] AS p95_ms
FROM days
