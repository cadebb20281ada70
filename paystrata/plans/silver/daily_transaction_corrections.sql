-- uses: fact_silver_scd2
WITH steps AS (
    SELECT n.valid_from::DATE AS load_date, o.transaction_id IS NULL AS is_new, n.customer_id <> o.customer_id AS moved,
           (n.customer_id, n.transaction_month, n.category, n.payment_type, n.spend) IS DISTINCT FROM
           (o.customer_id, o.transaction_month, o.category, o.payment_type, o.spend) AS differs,
           coalesce(n.spend, 0)::BIGINT - coalesce(o.spend, 0) AS change
    FROM fact_silver_scd2 n
    LEFT JOIN fact_silver_scd2 o ON o.transaction_id = n.transaction_id AND o.valid_to = n.valid_from
)
SELECT load_date, count(*) FILTER (is_new) AS new_transactions, count(*) FILTER (NOT differs) AS redeliveries,
       count(*) FILTER (differs AND NOT is_new) AS corrections, count(*) FILTER (moved) AS reassigned,
       coalesce(sum(change) FILTER (is_new), 0)::BIGINT AS new_spend,
       coalesce(sum(change) FILTER (NOT is_new), 0)::BIGINT AS corrected_spend
FROM steps
GROUP BY load_date
