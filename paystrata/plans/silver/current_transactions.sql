-- uses: transaction_versions
SELECT * FROM transaction_versions QUALIFY load_time = max(load_time) OVER (PARTITION BY transaction_id)
