SELECT msg_partition, msg_offset, msg_time, count(*) OVER same_message AS deliveries,
       max(msg_time) OVER same_message AS last_time
FROM topic_messages
WHERE topic = 'transactions' AND msg_value IS NOT NULL
WINDOW same_message AS (PARTITION BY msg_key, msg_value)
QUALIFY row_number() OVER (same_message ORDER BY msg_time, msg_partition, msg_offset) = 1
