-- uses: enriched_transactions
WITH spenders AS (
    SELECT city, customer_id, count(*) AS transactions, coalesce(sum(spend), 0)::BIGINT AS total_spend
    FROM enriched_transactions
    GROUP BY ALL
)
SELECT city,
       (row_number() OVER (PARTITION BY city ORDER BY total_spend DESC, customer_id))::INTEGER AS spend_rank,
       customer_id, transactions, total_spend,
       total_spend / nullif(sum(total_spend) OVER (PARTITION BY city), 0) AS city_share
FROM spenders
QUALIFY spend_rank <= 10
