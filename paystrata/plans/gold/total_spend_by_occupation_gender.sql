-- uses: transaction_versions, dim_silver_scd1
SELECT occupation, gender, sum(spend)::BIGINT AS total_spend
FROM transaction_versions JOIN dim_silver_scd1 USING (customer_id)
GROUP BY ALL
