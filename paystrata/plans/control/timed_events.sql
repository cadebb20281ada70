-- uses: typed_events
SELECT DISTINCT * FROM typed_events WHERE load_id <> '' AND log_time IS NOT NULL
