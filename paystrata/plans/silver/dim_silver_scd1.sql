-- uses: customer_states
SELECT * FROM customer_states QUALIFY load_time = max(load_time) OVER (PARTITION BY customer_id)
