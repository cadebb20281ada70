-- uses: transaction_versions, dim_silver_scd1
SELECT age_group, avg(spend) AS average_spend
FROM transaction_versions JOIN dim_silver_scd1 USING (customer_id)
GROUP BY ALL
