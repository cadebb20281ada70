-- The three gold reports, once without and once with the rescued rows.
-- uses: ingested_transactions, ingested_customers
WITH facts AS (
    SELECT * FROM (SELECT *, unnest([false, true]) AS keep_rescued FROM ingested_transactions)
    WHERE (keep_rescued OR _rescued_data IS NULL) AND customer_id IS NOT NULL AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY keep_rescued, transaction_id, load_time
        ORDER BY customer_id DESC, month DESC NULLS LAST, category DESC NULLS LAST, payment_type DESC NULLS LAST,
                 spend DESC NULLS LAST) = 1
), customers AS (
    SELECT * FROM (SELECT *, unnest([false, true]) AS keep_rescued FROM ingested_customers)
    WHERE (keep_rescued OR _rescued_data IS NULL) AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY keep_rescued, customer_id
        ORDER BY load_time DESC, age_group DESC NULLS LAST, city DESC NULLS LAST, occupation DESC NULLS LAST,
                 gender DESC NULLS LAST, marital_status DESC NULLS LAST, avg_income DESC NULLS LAST) = 1
), matched AS (
    SELECT keep_rescued, customer_id, category, spend, age_group, city, occupation, gender
    FROM facts JOIN customers USING (keep_rescued, customer_id)
)
SELECT keep_rescued, 'occupation_gender' AS report, occupation AS group_1, gender AS group_2,
       sum(spend)::BIGINT AS total_spend
FROM matched GROUP BY ALL
UNION ALL BY NAME
SELECT keep_rescued, 'age_group' AS report, age_group AS group_1, avg(spend) AS average_spend
FROM matched GROUP BY ALL
UNION ALL BY NAME
SELECT keep_rescued, 'city_category' AS report, city AS group_1, category AS group_2,
       CASE WHEN keep_rescued THEN count(DISTINCT customer_id) ELSE count(*) END AS customer_count
FROM matched GROUP BY keep_rescued, city, category
