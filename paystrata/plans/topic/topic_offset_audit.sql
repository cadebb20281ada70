WITH compared AS (
    SELECT *, msg_offset - lag(msg_offset) OVER by_offset - 1 AS skipped,
           epoch_us(max(msg_time) OVER by_offset) - epoch_us(msg_time) AS lateness_us
    FROM topic_messages
    WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gaps,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (lateness_us > 0) AS late_messages,
       max(lateness_us) // 1000 AS max_lateness_ms
FROM compared
GROUP BY ALL
