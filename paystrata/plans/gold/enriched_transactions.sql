-- uses: current_transactions, dim_silver_scd1
SELECT t.*, c.* EXCLUDE (customer_id, load_time)
FROM current_transactions t JOIN dim_silver_scd1 c USING (customer_id)
