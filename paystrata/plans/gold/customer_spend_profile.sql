-- uses: current_transactions, dim_silver_scd1
WITH favourites AS (
    SELECT customer_id, category AS top_category
    FROM current_transactions
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, city, count(transaction_id) AS transactions, count(DISTINCT category) AS categories,
       coalesce(sum(spend), 0)::BIGINT AS total_spend, avg(spend) AS average_spend, max(spend) AS max_spend,
       max(t.load_time) AS last_load, top_category
FROM dim_silver_scd1
LEFT JOIN current_transactions t USING (customer_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
