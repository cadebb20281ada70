-- uses: extract_jobs
SELECT job_id, c.*
FROM extract_jobs JOIN source_customers c USING (source_db_name)
WHERE old_mark IS NULL OR updated_at > old_mark
