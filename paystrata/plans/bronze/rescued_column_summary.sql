WITH both_feeds AS (
    SELECT 'fact_bronze' AS table_name, _rescued_data, load_time FROM fact_bronze
    UNION ALL
    SELECT 'dim_bronze', _rescued_data, load_time FROM dim_bronze
), objects AS (
    SELECT *, CASE WHEN json_valid(_rescued_data) AND regexp_matches(_rescued_data, '^\s*\{')
                   THEN _rescued_data END AS body
    FROM both_feeds
), members AS (
    SELECT table_name, load_time, body ->> '_file_path' AS file, unnest(json_keys(body)) AS column_name,
           unnest(body ->> '$.*') AS text
    FROM objects
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, text) AS frequency
    FROM members
    WHERE column_name <> '_file_path' AND text IS NOT NULL
)
SELECT table_name, column_name, count(*) AS rescued_values, count(DISTINCT text) AS distinct_values,
       count(DISTINCT file) AS files, min(load_time) AS first_load, max(load_time) AS last_load,
       first(text ORDER BY frequency DESC, text) AS top_value
FROM counted
GROUP BY ALL
