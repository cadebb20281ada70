-- uses: fact_changes
WITH RECURSIVE shared AS (
    SELECT * FROM (SELECT DISTINCT transaction_id, customer_id FROM fact_changes)
    QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
), labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM shared
    UNION ALL
    SELECT s.customer_id, min(offer.group_id)
    FROM (SELECT transaction_id, min(group_id) AS group_id FROM labels JOIN shared USING (customer_id) GROUP BY 1) offer
    JOIN shared s USING (transaction_id)
    JOIN recurring.labels known ON known.customer_id = s.customer_id
    WHERE offer.group_id < known.group_id
    GROUP BY s.customer_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) AS shared_transactions
FROM labels JOIN shared USING (customer_id)
GROUP BY customer_id, group_id
