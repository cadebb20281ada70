-- uses: current_transactions
WITH dated AS (
    SELECT category, spend, number
    FROM current_transactions
    JOIN range(1, 13) AS months(number)
      ON lower(trim(transaction_month, ' ')) = lower(monthname(make_date(2024, number, 1)))
    WHERE regexp_full_match(transaction_month, '[A-Za-z ]+')
), calendar AS (
    SELECT category, unnest(range(1, 13)) AS number FROM (SELECT DISTINCT category FROM dated)
), totals AS (
    SELECT c.category, c.number::INTEGER AS month_number, coalesce(sum(d.spend), 0)::BIGINT AS total_spend
    FROM calendar c LEFT JOIN dated d ON d.category IS NOT DISTINCT FROM c.category AND d.number = c.number
    GROUP BY ALL
)
SELECT *, total_spend - lag(total_spend) OVER by_month AS spend_change,
       (sum(total_spend) OVER by_month)::BIGINT AS running_spend,
       total_spend / nullif(sum(total_spend) OVER (PARTITION BY month_number), 0) AS month_share
FROM totals
WINDOW by_month AS (PARTITION BY category ORDER BY month_number)
