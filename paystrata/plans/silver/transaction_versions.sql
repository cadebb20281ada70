-- uses: fact_changes
SELECT * EXCLUDE (committed_at)
FROM fact_changes
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, load_time
    ORDER BY customer_id DESC, transaction_month DESC NULLS LAST, category DESC NULLS LAST,
             payment_type DESC NULLS LAST, spend DESC NULLS LAST) = 1
