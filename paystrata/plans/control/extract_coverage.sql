-- uses: extract_jobs, source_extract_to_landing
WITH judged AS (
    SELECT source_db_name, updated_at, row_id IN (SELECT row_id FROM source_extract_to_landing) AS pending,
           (SELECT count(*) FROM extract_jobs j WHERE j.source_db_name = c.source_db_name) AS jobs
    FROM source_customers c
)
SELECT source_db_name, jobs, count(*) AS source_rows, count(*) FILTER (pending) AS pending_rows,
       count(*) FILTER (NOT pending AND (jobs = 0 OR updated_at IS NULL)) AS unreachable_rows,
       min(updated_at) FILTER (pending) AS pending_since
FROM judged
GROUP BY ALL
