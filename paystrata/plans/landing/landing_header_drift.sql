-- uses: landed_files, landed_lines
WITH headers AS (
    SELECT f.feed, f.file_name, h.fields AS names,
           string_split(CASE f.feed
               WHEN 'fact' THEN 'customer_id,month,category,payment_type,spend,transaction_id'
               ELSE 'customer_id,age_group,city,occupation,gender,marital status,avg_income' END, ',') AS expected
    FROM landed_files f
    LEFT JOIN landed_lines h ON h.feed = f.feed AND h.file_name = f.file_name AND h.line_number = 1
), compared AS (
    SELECT *, list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing,
           list_distinct(list_filter(names, lambda name: NOT list_contains(expected, name))) AS surplus
    FROM headers
)
SELECT h.feed, h.file_name,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN names = expected THEN 'same'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'changed' END AS header_status,
       CASE WHEN len(missing) > 0 THEN array_to_string(list_sort(missing), ',') END AS missing_columns,
       CASE WHEN len(surplus) > 0 THEN array_to_string(list_sort(surplus), ',') END AS unknown_columns,
       count(r.line) AS records,
       count(*) FILTER (len(r.fields) < len(names)) AS short_records,
       count(*) FILTER (len(r.fields) > len(names)) AS long_records
FROM compared h LEFT JOIN landed_lines r ON r.feed = h.feed AND r.file_name = h.file_name AND r.line_number > 1
GROUP BY ALL
