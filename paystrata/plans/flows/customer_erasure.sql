-- uses: fact_changes, fact_silver_scd2
WITH erased AS (
    SELECT customer_id FROM dim_bronze EXCEPT SELECT customer_id FROM source_customers
), remaining AS (
    SELECT * FROM fact_changes ANTI JOIN erased USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, load_time
        ORDER BY customer_id DESC, transaction_month DESC NULLS LAST, category DESC NULLS LAST,
                 payment_type DESC NULLS LAST, spend DESC NULLS LAST) = 1
), mended AS (
    SELECT *, load_time AS valid_from,
           lead(load_time) OVER (PARTITION BY transaction_id ORDER BY load_time) AS valid_to
    FROM remaining
)
SELECT transaction_id, valid_from,
       CASE WHEN m.customer_id IS NULL THEN 'deleted' WHEN m.customer_id <> h.customer_id THEN 'replaced'
            ELSE 'extended' END AS action,
       m.customer_id, m.spend, m.valid_to, h.valid_to AS old_valid_to
FROM fact_silver_scd2 h LEFT JOIN mended m USING (transaction_id, valid_from)
WHERE m.customer_id IS DISTINCT FROM h.customer_id OR m.valid_to IS DISTINCT FROM h.valid_to
