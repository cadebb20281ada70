-- uses: parsed_messages
WITH members AS (
    SELECT msg_time, unnest(list_distinct(json_keys(CASE WHEN is_object THEN decode(msg_value) END))) AS member
    FROM parsed_messages
)
SELECT member, member IN ('customer_id', 'month', 'category', 'payment_type', 'spend', 'transaction_id') AS expected,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM members
GROUP BY member
