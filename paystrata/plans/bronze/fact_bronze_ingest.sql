-- uses: ingested_transactions
SELECT * EXCLUDE (load_time) FROM ingested_transactions
