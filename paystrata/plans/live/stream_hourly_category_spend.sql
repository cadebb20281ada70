-- uses: parsed_messages
SELECT date_trunc('hour', msg_time) AS hour_start, category, count(*) AS messages,
       sum(spend)::BIGINT AS total_spend, max(spend) AS max_spend
FROM parsed_messages
WHERE customer_id IS NOT NULL
GROUP BY ALL
