-- uses: fact_changes, dim_changes
WITH contents AS (
    SELECT 'fact_bronze' AS table_name, transaction_id::VARCHAR AS key_value, load_time,
           ['customer_id', 'month', 'category', 'payment_type', 'spend'] AS names,
           [customer_id, transaction_month, category, payment_type, spend::VARCHAR] AS content
    FROM fact_changes
    UNION ALL
    SELECT 'dim_bronze', customer_id, load_time,
           ['age_group', 'city', 'occupation', 'gender', 'marital_status', 'avg_income'],
           [age_group, city, occupation, gender, marital_status, avg_income::VARCHAR]
    FROM dim_changes
), ties AS (
    SELECT table_name, key_value, load_time, names, count(*) AS tied_rows, list(DISTINCT content) AS contents
    FROM contents
    GROUP BY ALL
)
SELECT table_name, key_value, load_time, tied_rows, len(contents) AS variants,
       array_to_string(list_filter(names, lambda name, place: len(list_filter(
           contents, lambda content: content[place] IS DISTINCT FROM contents[1][place])) > 0), ','
       ) AS differing_columns
FROM ties
WHERE len(contents) > 1
