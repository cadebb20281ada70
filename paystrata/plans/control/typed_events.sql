-- The run events with their timestamp as log_time, which is null if the text is not valid.
SELECT *,
       CASE WHEN regexp_full_match(log_timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
                 AND log_timestamp NOT LIKE '0000%'
            THEN try_cast(left(rtrim(log_timestamp, 'Z'), 26) AS TIMESTAMP) END AS log_time
FROM run_events
