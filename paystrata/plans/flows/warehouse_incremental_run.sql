-- uses: transaction_versions, dim_changes, continuous_topic_to_silver, source_extract_to_landing
WITH new_facts AS (
    SELECT * FROM continuous_topic_to_silver
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY customer_id DESC, transaction_month DESC NULLS LAST, category DESC NULLS LAST,
                 payment_type DESC NULLS LAST, spend DESC NULLS LAST) = 1
), new_customers AS (
    SELECT nullif(customer_id, '') AS customer_id, nullif(age_group, '') AS age_group, nullif(city, '') AS city,
           nullif(occupation, '') AS occupation, nullif(gender, '') AS gender,
           nullif(marital_status, '') AS marital_status, avg_income, 'infinity'::TIMESTAMP AS load_time
    FROM source_extract_to_landing JOIN job_parameters USING (job_id)
    WHERE storage_url <> '' AND container_name <> '' AND source_name <> ''
), customers AS (
    SELECT * FROM (FROM dim_changes UNION ALL BY NAME FROM new_customers)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY load_time DESC, age_group DESC NULLS LAST, city DESC NULLS LAST, occupation DESC NULLS LAST,
                 gender DESC NULLS LAST, marital_status DESC NULLS LAST, avg_income DESC NULLS LAST) = 1
), matched AS (
    SELECT category, spend, age_group, city, occupation, gender
    FROM (FROM transaction_versions UNION ALL BY NAME FROM new_facts) JOIN customers USING (customer_id)
)
SELECT 'occupation_gender' AS report, occupation AS group_1, gender AS group_2, sum(spend)::BIGINT AS total_spend
FROM matched GROUP BY ALL
UNION ALL BY NAME
SELECT 'age_group' AS report, age_group AS group_1, avg(spend) AS average_spend FROM matched GROUP BY ALL
UNION ALL BY NAME
SELECT 'city_category' AS report, city AS group_1, category AS group_2, count(*) AS customer_count
FROM matched GROUP BY ALL
