-- uses: transaction_versions
SELECT * EXCLUDE (load_time), load_time AS valid_from, lead(load_time) OVER by_load AS valid_to,
       lead(load_time) OVER by_load IS NULL AS is_current
FROM transaction_versions
WINDOW by_load AS (PARTITION BY transaction_id ORDER BY load_time)
