-- uses: enriched_transactions
SELECT city, category, count(*) AS transactions, coalesce(sum(spend), 0)::BIGINT AS total_spend
FROM enriched_transactions
GROUP BY ALL
