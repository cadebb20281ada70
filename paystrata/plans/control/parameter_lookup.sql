WITH used AS (
    SELECT job_id, count(DISTINCT nullif(load_id, '')) AS runs,
           (SELECT count(*) FROM job_parameters p WHERE p.job_id = e.job_id) AS matches
    FROM run_events e
    WHERE job_id IS NOT NULL
    GROUP BY job_id
)
SELECT u.*, CASE matches WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS lookup_status,
       source_name, host_name, port, source_db_name, secret_name, container_name, email_id
FROM used u LEFT JOIN job_parameters p ON p.job_id = u.job_id AND u.matches = 1
