-- uses: transaction_versions
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY transaction_id ORDER BY load_time) - row_number() OVER (
               PARTITION BY transaction_id, customer_id, transaction_month, category, payment_type, spend
               ORDER BY load_time) AS run
    FROM transaction_versions
)
SELECT transaction_id, customer_id, transaction_month, category, payment_type, spend,
       min(load_time) AS valid_from,
       lead(min(load_time)) OVER (PARTITION BY transaction_id ORDER BY min(load_time)) AS valid_to,
       max(load_time) AS last_seen, count(*) AS deliveries
FROM numbered
GROUP BY transaction_id, customer_id, transaction_month, category, payment_type, spend, run
