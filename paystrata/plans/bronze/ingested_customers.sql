-- uses: ingested_records
SELECT file_name, kept['customer_id'] AS customer_id, kept['age_group'] AS age_group, kept['city'] AS city,
       kept['occupation'] AS occupation, kept['gender'] AS gender, kept['marital status'] AS marital_status,
       kept['avg_income']::INTEGER AS avg_income, _rescued_data, landed_at AS load_time
FROM ingested_records
WHERE feed = 'dim'
