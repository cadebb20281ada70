-- uses: fact_changes, fact_silver_scd2
WITH old_versions AS (
    SELECT * FROM fact_changes
    WHERE committed_at < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, load_time
        ORDER BY customer_id DESC, transaction_month DESC NULLS LAST, category DESC NULLS LAST,
                 payment_type DESC NULLS LAST, spend DESC NULLS LAST) = 1
), old_history AS (
    SELECT *, lead(load_time) OVER (PARTITION BY transaction_id ORDER BY load_time) AS valid_to
    FROM old_versions
), compared AS (
    SELECT n.* EXCLUDE (is_current), o.valid_to AS old_valid_to,
           CASE WHEN o.transaction_id IS NULL THEN 'inserted'
                WHEN (n.customer_id, n.transaction_month, n.category, n.payment_type, n.spend) IS DISTINCT FROM
                     (o.customer_id, o.transaction_month, o.category, o.payment_type, o.spend) THEN 'replaced'
                WHEN n.valid_to IS DISTINCT FROM o.valid_to THEN 'closed' END AS action
    FROM fact_silver_scd2 n
    LEFT JOIN old_history o ON o.transaction_id = n.transaction_id AND o.load_time = n.valid_from
)
SELECT * FROM compared WHERE action IS NOT NULL
