-- uses: ingested_customers
SELECT * EXCLUDE (load_time) FROM ingested_customers
