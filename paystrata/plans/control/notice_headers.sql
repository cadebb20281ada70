-- Everything of a notice but its body.
-- uses: typed_events
WITH wording(kind, label, status_text, status_color) AS (
    VALUES ('started', 'InProgress', 'In Progress', 'Red'),
           ('completed', 'Completed', 'Completed', 'Green'),
           ('failed', 'Failed', 'Failed', 'Red'),
           ('copy_error', 'Source File Copy Failed', 'Failed', 'Red')
)
SELECT load_id, kind, (SELECT min(email_id) FROM job_parameters p WHERE p.job_id = e.job_id) AS recipient,
       ' [' || env || ']' || flow_name || ':[' || label || ']' AS subject, status_text, status_color,
       CASE WHEN kind IN ('completed', 'failed')
            THEN strftime(log_time + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') END AS job_end
FROM typed_events e JOIN wording USING (kind)
