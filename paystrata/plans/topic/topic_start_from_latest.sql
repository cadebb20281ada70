SELECT msg_partition, msg_offset, msg_time, octet_length(msg_value)::INTEGER AS value_bytes
FROM topic_messages
WHERE topic = 'transactions'
QUALIFY max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) >= TIMESTAMP '2024-04-18'
