-- uses: enriched_transactions
SELECT grouping(city, age_group, category, payment_type)::INTEGER AS rolled_up,
       city, age_group, category, payment_type,
       count(*) AS transactions, count(DISTINCT customer_id) AS customers, sum(spend)::BIGINT AS total_spend
FROM enriched_transactions
GROUP BY CUBE (city, age_group, category, payment_type)
HAVING count(*) > 0
