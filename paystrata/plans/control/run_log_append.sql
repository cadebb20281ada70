-- uses: typed_events
SELECT env, flow_name, log_message, replace(status, '''', '"') AS status, trigger_type, load_id, log_time
FROM typed_events
