-- uses: transaction_versions, dim_silver_scd1
SELECT city, category, count(*) AS customer_count
FROM transaction_versions JOIN dim_silver_scd1 USING (customer_id)
GROUP BY ALL
