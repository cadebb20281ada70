-- uses: current_transactions, customer_states, dim_silver_scd1
SELECT s.city, t.category, count(*) AS transactions, sum(t.spend)::BIGINT AS total_spend,
       count(*) FILTER (s.city IS DISTINCT FROM c.city) AS moved_transactions
FROM current_transactions t
ASOF JOIN customer_states s ON t.customer_id = s.customer_id AND t.load_time >= s.load_time
JOIN dim_silver_scd1 c ON c.customer_id = t.customer_id
GROUP BY ALL
