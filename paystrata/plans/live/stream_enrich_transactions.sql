-- uses: parsed_messages, dim_silver_scd1
SELECT msg_partition, msg_offset, customer_id, category, spend, c.load_time IS NOT NULL AS known_customer,
       age_group, city, occupation, gender
FROM parsed_messages LEFT JOIN dim_silver_scd1 c USING (customer_id)
WHERE customer_id IS NOT NULL
