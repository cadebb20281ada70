-- uses: dim_changes
WITH judged AS (
    SELECT *, CASE WHEN _rescued_data IS NOT NULL THEN 'rescued'
                   WHEN customer_id IS NULL THEN 'no_customer'
                   WHEN transaction_id IS NULL THEN 'no_key' END AS barred
    FROM fact_bronze
), ranked AS (
    SELECT *, max(load_time) OVER (PARTITION BY barred, transaction_id) AS last_load,
           row_number() OVER (
               PARTITION BY barred, transaction_id, load_time
               ORDER BY customer_id DESC, month DESC NULLS LAST, category DESC NULLS LAST,
                        payment_type DESC NULLS LAST, spend DESC NULLS LAST) AS place
    FROM judged
), fated AS (
    SELECT *, CASE WHEN barred IS NOT NULL THEN barred
                   WHEN place > 1 THEN 'tie_dropped'
                   WHEN customer_id NOT IN (SELECT customer_id FROM dim_changes) THEN 'unmatched'
                   WHEN load_time < last_load THEN 'gold_superseded'
                   ELSE 'gold_current' END AS fate
    FROM ranked
)
SELECT load_time::DATE AS load_date, fate, count(*) AS bronze_rows, coalesce(sum(spend), 0)::BIGINT AS total_spend
FROM fated
GROUP BY ALL
