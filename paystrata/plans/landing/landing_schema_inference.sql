-- uses: landed_files, landed_lines, landed_fields
WITH first_days AS (
    SELECT feed, min(landed_at)::DATE AS first_day FROM landed_files GROUP BY feed
), evidence AS (
    SELECT feed, landed_at, unnest(fields) AS column_name, NULL AS width FROM landed_lines WHERE line_number = 1
    UNION ALL
    SELECT feed, landed_at, name,
           CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INTEGER) IS NOT NULL THEN 1
                WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL THEN 2
                WHEN regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 3
                ELSE 4 END
    FROM landed_fields
    WHERE name IS NOT NULL
), typed AS (
    SELECT feed, column_name, count(width) AS filled_values,
           CASE WHEN bool_or(landed_at::DATE = first_day) THEN
               ['int', 'bigint', 'double', 'string'][coalesce(max(width) FILTER (landed_at::DATE = first_day), 4)]
           END AS pinned_type,
           ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS overall_type
    FROM evidence JOIN first_days USING (feed)
    GROUP BY feed, column_name
)
SELECT *, pinned_type IS DISTINCT FROM overall_type AS drifted FROM typed
