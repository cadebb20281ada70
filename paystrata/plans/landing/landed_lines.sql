-- Every non-empty line of every file with its fields. Line 1 is the header.
-- uses: landed_files
WITH split AS (
    SELECT * EXCLUDE (content),
           list_filter(regexp_split_to_array(content, '\r?\n'), lambda text: text <> '') AS lines
    FROM landed_files
), numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line FROM split
)
SELECT *,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"')
                              THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                              ELSE field END) AS fields
FROM numbered
