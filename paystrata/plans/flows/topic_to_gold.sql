-- uses: parsed_messages
WITH facts AS (
    SELECT * FROM parsed_messages
    WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND (spend IS NOT NULL OR spend_text IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, msg_time
        ORDER BY customer_id DESC, month DESC NULLS LAST, category DESC NULLS LAST, payment_type DESC NULLS LAST,
                 spend DESC NULLS LAST) = 1
), extracted AS (
    SELECT nullif(customer_id, '') AS customer_id, nullif(age_group, '') AS age_group, nullif(city, '') AS city,
           nullif(occupation, '') AS occupation, nullif(gender, '') AS gender,
           nullif(marital_status, '') AS marital_status, avg_income, updated_at
    FROM source_customers
), customers AS (
    SELECT * FROM extracted
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, age_group DESC NULLS LAST, city DESC NULLS LAST,
                 occupation DESC NULLS LAST, gender DESC NULLS LAST, marital_status DESC NULLS LAST,
                 avg_income DESC NULLS LAST) = 1
)
SELECT occupation, gender, sum(spend)::BIGINT AS total_spend
FROM facts JOIN customers USING (customer_id)
GROUP BY ALL
