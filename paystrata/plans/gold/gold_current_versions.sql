-- uses: fact_silver_scd2, dim_silver_scd1
SELECT occupation, gender, count(*) AS all_versions, count(*) FILTER (is_current) AS current_versions,
       coalesce(sum(spend), 0)::BIGINT AS all_spend,
       coalesce(sum(spend) FILTER (is_current), 0)::BIGINT AS current_spend,
       coalesce(sum(spend) FILTER (NOT is_current), 0)::BIGINT AS overstated_spend
FROM fact_silver_scd2 JOIN dim_silver_scd1 USING (customer_id)
GROUP BY ALL
