-- uses: transaction_versions, dim_changes
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM dim_bronze) THEN 'only_rescued'
            WHEN customer_id IN (SELECT customer_id FROM source_customers) THEN 'not_loaded'
            ELSE 'unknown' END AS cause,
       count(*) AS versions, count(DISTINCT transaction_id) AS transactions, sum(spend)::BIGINT AS lost_spend,
       min(load_time) AS first_load, max(load_time) AS last_load
FROM transaction_versions ANTI JOIN dim_changes USING (customer_id)
GROUP BY customer_id
