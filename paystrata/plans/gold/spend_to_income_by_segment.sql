-- uses: current_transactions, dim_silver_scd1
WITH ratios AS (
    SELECT occupation, marital_status, avg_income, coalesce(sum(spend), 0) / avg_income AS ratio
    FROM dim_silver_scd1 LEFT JOIN current_transactions USING (customer_id)
    WHERE avg_income > 0
    GROUP BY customer_id, occupation, marital_status, avg_income
)
SELECT occupation, marital_status, count(*) AS customers, avg(avg_income) AS mean_income,
       avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM ratios
GROUP BY ALL
