-- Every non-empty field of every record with the name of its column, which is null beyond the header.
-- uses: landed_lines
WITH cells AS (
    SELECT feed, file_name, landed_at, line_number, generate_subscripts(fields, 1) AS place, unnest(fields) AS text
    FROM landed_lines
    WHERE line_number > 1
)
SELECT c.*, h.fields[c.place] AS name, list_position(h.fields, h.fields[c.place]) = c.place AS first_of_name
FROM cells c JOIN landed_lines h ON h.feed = c.feed AND h.file_name = c.file_name AND h.line_number = 1
WHERE c.text <> ''
