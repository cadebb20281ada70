-- uses: dim_silver_scd1
WITH source AS (
    SELECT * FROM source_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
), compared AS (
    SELECT customer_id, s.updated_at, c.load_time,
           CASE WHEN c.load_time IS NULL THEN 'only_source'
                WHEN s.row_id IS NULL THEN 'only_silver'
                ELSE 'changed' END AS difference,
           concat_ws(',', CASE WHEN s.age_group IS DISTINCT FROM c.age_group THEN 'age_group' END,
                          CASE WHEN s.city IS DISTINCT FROM c.city THEN 'city' END,
                          CASE WHEN s.occupation IS DISTINCT FROM c.occupation THEN 'occupation' END,
                          CASE WHEN s.gender IS DISTINCT FROM c.gender THEN 'gender' END,
                          CASE WHEN s.marital_status IS DISTINCT FROM c.marital_status THEN 'marital_status' END,
                          CASE WHEN s.avg_income IS DISTINCT FROM c.avg_income THEN 'avg_income' END) AS differing
    FROM source s FULL JOIN dim_silver_scd1 c USING (customer_id)
)
SELECT customer_id, difference, CASE WHEN difference = 'changed' THEN differing END AS changed_columns,
       updated_at, load_time
FROM compared
WHERE difference <> 'changed' OR differing <> ''
