-- uses: extract_jobs, source_extract_to_landing
WITH outcomes AS (
    SELECT job_id, CASE WHEN j.source_db_name IS NULL THEN 'Failed' ELSE 'Completed' END AS status,
           count(row_id) AS rows_copied, old_mark, coalesce(max(updated_at), old_mark) AS new_mark, recipient
    FROM extract_jobs j LEFT JOIN source_extract_to_landing USING (job_id)
    GROUP BY job_id, j.source_db_name, old_mark, recipient
)
SELECT *, ' [prod]source_copy:[' || status || ']' AS subject FROM outcomes
