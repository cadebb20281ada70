-- uses: bronze_arrivals
WITH judged AS (
    SELECT *, epoch_us(committed_at) - epoch_us(load_time) AS delay_us,
           key_value IS NOT NULL AND load_time < max(load_time) OVER (
               PARTITION BY table_name, key_value ORDER BY epoch_us(committed_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM bronze_arrivals
)
SELECT table_name, committed_at::DATE AS commit_date, count(*) AS committed_rows,
       count(*) FILTER (delay_us > 3600000000) AS late_rows, count(*) FILTER (overtaken) AS overtaken_rows,
       floor(max(delay_us) / 1000000)::BIGINT AS max_delay_seconds
FROM judged
GROUP BY ALL
