-- uses: parsed_messages
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
            WHEN NOT is_object THEN 'not_json_object'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN transaction_id IS NULL THEN 'bad_transaction_id'
            WHEN spend IS NULL AND spend_text IS NOT NULL THEN 'bad_spend' END AS reason
FROM parsed_messages
WHERE reason IS NOT NULL
