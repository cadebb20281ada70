-- uses: fact_silver_scd2, rescued_spend_repair
WITH offered AS (
    SELECT * EXCLUDE (valid_to, is_current), false AS replayed FROM fact_silver_scd2
    UNION ALL
    SELECT transaction_id, customer_id, month, category, payment_type, spend, load_time, true
    FROM rescued_spend_repair
    WHERE repaired AND customer_id IS NOT NULL AND transaction_id IS NOT NULL
), winners AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, valid_from
        ORDER BY customer_id DESC, transaction_month DESC NULLS LAST, category DESC NULLS LAST,
                 payment_type DESC NULLS LAST, spend DESC NULLS LAST, replayed) = 1
), history AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY valid_from) AS valid_to FROM winners
)
SELECT n.* EXCLUDE (replayed), o.valid_to AS old_valid_to,
       CASE WHEN o.transaction_id IS NULL THEN 'inserted' WHEN replayed THEN 'replaced' ELSE 'closed' END AS action
FROM history n LEFT JOIN fact_silver_scd2 o ON o.transaction_id = n.transaction_id AND o.valid_from = n.valid_from
WHERE replayed OR n.valid_to IS DISTINCT FROM o.valid_to
