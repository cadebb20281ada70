-- Every landed record with a map of the fields that fit the feed's schema, and the rest as rescued data.
-- uses: landed_lines, landed_fields
WITH judged AS (
    SELECT *, coalesce(name, '_c' || (place - 1)) AS member,
           coalesce(first_of_name AND CASE
               WHEN (feed, name) IN (('fact', 'spend'), ('dim', 'avg_income'))
                   THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INTEGER) IS NOT NULL
               WHEN (feed, name) = ('fact', 'transaction_id')
                   THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN feed = 'fact' THEN name IN ('customer_id', 'month', 'category', 'payment_type')
               ELSE name IN ('customer_id', 'age_group', 'city', 'occupation', 'gender', 'marital status')
           END, false) AS fits
    FROM landed_fields
), gathered AS (
    SELECT feed, file_name, line_number,
           map(list(name ORDER BY place) FILTER (fits), list(text ORDER BY place) FILTER (fits)) AS kept,
           '{' || string_agg(to_json(member) || ':' || to_json(text), ',' ORDER BY member, text) FILTER (NOT fits)
               || ',"_file_path":' || to_json(file_name) || '}' AS _rescued_data
    FROM judged
    GROUP BY feed, file_name, line_number
)
SELECT feed, file_name, landed_at, kept, _rescued_data
FROM landed_lines LEFT JOIN gathered USING (feed, file_name, line_number)
WHERE line_number > 1
