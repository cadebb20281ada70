-- uses: parsed_messages
WITH flagged AS (
    SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY customer_id ORDER BY msg_time) + INTERVAL 30 MINUTE AS opens
    FROM parsed_messages
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY msg_time) AS session FROM flagged
)
SELECT customer_id, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS messages,
       coalesce(sum(spend), 0)::BIGINT AS total_spend
FROM numbered
GROUP BY customer_id, session
