-- uses: enriched_transactions
WITH mix AS (
    SELECT age_group, payment_type, count(*) AS transactions, coalesce(sum(spend), 0)::BIGINT AS total_spend
    FROM enriched_transactions
    GROUP BY ALL
)
SELECT *, transactions / sum(transactions) OVER (PARTITION BY age_group) AS transaction_share,
       total_spend / nullif(sum(total_spend) OVER (PARTITION BY age_group), 0) AS spend_share
FROM mix
