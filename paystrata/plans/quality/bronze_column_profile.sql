WITH cells AS (
    SELECT 'fact_bronze' AS table_name, unnest(range(6)) AS place,
           unnest([customer_id, month, category, payment_type, spend::VARCHAR, transaction_id::VARCHAR]) AS text,
           unnest([NULL, NULL, NULL, NULL, spend, transaction_id]) AS number
    FROM fact_bronze
    UNION ALL
    SELECT 'dim_bronze', unnest(range(7)),
           unnest([customer_id, age_group, city, occupation, gender, marital_status, avg_income::VARCHAR]),
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, avg_income])
    FROM dim_bronze
), counted AS (
    SELECT *, count(*) AS frequency FROM cells GROUP BY ALL
), names AS (
    SELECT 'fact_bronze' AS table_name, unnest(range(6)) AS place,
           unnest(['customer_id', 'month', 'category', 'payment_type', 'spend', 'transaction_id']) AS column_name
    UNION ALL
    SELECT 'dim_bronze', unnest(range(7)),
           unnest(['customer_id', 'age_group', 'city', 'occupation', 'gender', 'marital_status', 'avg_income'])
)
SELECT table_name, column_name, coalesce(sum(frequency), 0)::BIGINT AS total_rows,
       coalesce(sum(frequency) FILTER (text IS NULL), 0)::BIGINT AS null_rows, count(text) AS distinct_values,
       first(text ORDER BY number, text) FILTER (text IS NOT NULL) AS min_value,
       last(text ORDER BY number, text) FILTER (text IS NOT NULL) AS max_value,
       first(text ORDER BY frequency DESC, number, text) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(frequency) FILTER (text IS NOT NULL), 0) AS top_rows
FROM names LEFT JOIN counted USING (table_name, place)
GROUP BY ALL
