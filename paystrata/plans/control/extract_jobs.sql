-- One row per job; the database is null for a job that is refused.
SELECT job_id, CASE WHEN count(*) = 1 THEN min(source_db_name) END AS source_db_name, min(email_id) AS recipient,
       (SELECT max(high_water) FROM extract_marks m WHERE m.job_id = p.job_id) AS old_mark
FROM job_parameters p
WHERE job_id IS NOT NULL
GROUP BY job_id
