-- uses: landed_files, landed_lines
SELECT feed, file_name, first_value(file_name) OVER copies AS original_file, records,
       (epoch_us(landed_at) - epoch_us(first_value(landed_at) OVER copies)) // 1000000 AS delay_seconds
FROM landed_files
JOIN (SELECT feed, file_name, count(*) AS records FROM landed_lines WHERE line_number > 1 GROUP BY ALL)
    USING (feed, file_name)
WINDOW copies AS (PARTITION BY feed, content ORDER BY landed_at, file_name)
QUALIFY file_name <> original_file
