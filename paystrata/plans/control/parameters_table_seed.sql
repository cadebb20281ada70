SELECT * EXCLUDE (job_id), job_id::VARCHAR AS job_id FROM job_parameters
