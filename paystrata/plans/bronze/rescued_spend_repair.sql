WITH objects AS (
    SELECT * EXCLUDE (spend), CASE WHEN json_valid(_rescued_data) THEN _rescued_data END AS body FROM fact_bronze
), candidates AS (
    SELECT transaction_id, customer_id, month, category, payment_type, load_time, body ->> 'spend' AS raw_spend
    FROM objects
    WHERE json_type(body, '$.spend') = 'VARCHAR' AND list_has_all(['spend', '_file_path'], json_keys(body))
), parsed AS (
    SELECT *, try_cast(regexp_extract(translate(raw_spend, ', ¤', ''), '^([+-]?[0-9]+)(\.0+)?$', 1) AS INTEGER) AS spend
    FROM candidates
)
SELECT *, spend IS NOT NULL AS repaired FROM parsed
