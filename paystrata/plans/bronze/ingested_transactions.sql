-- uses: ingested_records
SELECT file_name, kept['customer_id'] AS customer_id, kept['month'] AS month, kept['category'] AS category,
       kept['payment_type'] AS payment_type, kept['spend']::INTEGER AS spend,
       kept['transaction_id']::BIGINT AS transaction_id, _rescued_data, landed_at AS load_time
FROM ingested_records
WHERE feed = 'fact'
