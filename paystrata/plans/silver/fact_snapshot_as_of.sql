-- uses: fact_silver_scd2
SELECT * EXCLUDE (valid_to, is_current),
       row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from) AS version_number,
       valid_to AS superseded_at
FROM fact_silver_scd2
QUALIFY valid_from <= TIMESTAMP '2024-03-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-03-01')
