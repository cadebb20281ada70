SELECT customer_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM fact_bronze
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY 500 * approx_rows >= total_rows
