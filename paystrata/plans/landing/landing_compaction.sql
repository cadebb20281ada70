-- uses: landed_lines
SELECT h.landed_at::DATE AS landed_date, h.line AS header, count(DISTINCT file_name) AS source_files,
       count(*) AS records, count(DISTINCT r.line) AS distinct_records, sum(length(r.line))::BIGINT AS record_chars
FROM landed_lines h JOIN landed_lines r USING (feed, file_name)
WHERE feed = 'fact' AND h.line_number = 1 AND r.line_number > 1
GROUP BY ALL
