WITH verdicts AS (
    SELECT list_transform([
               customer_id IS NOT NULL, category IS NOT NULL, payment_type IS NOT NULL,
               regexp_full_match(customer_id, 'CUS[0-9]+'),
               month IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
                         'October', 'November', 'December'),
               spend BETWEEN 10 AND 15000, transaction_id BETWEEN 1000000000 AND 9999999999
           ], lambda passed: (passed IS NOT TRUE)::INTEGER) AS failed
    FROM fact_bronze
    WHERE _rescued_data IS NULL
), rules(place, rule_name) AS (
    VALUES (1, 'customer_id_exists'), (2, 'category_exists'), (3, 'payment_type_exists'), (4, 'customer_id_form'),
           (5, 'month_known'), (6, 'spend_in_range'), (7, 'transaction_id_in_range')
), checks AS (
    SELECT generate_subscripts(failed, 1) AS place, unnest(failed) AS failure, list_sum(failed) AS failures
    FROM verdicts
)
SELECT rule_name, count(failure) AS checked_rows, count(*) FILTER (failure = 1) AS failed_rows,
       count(*) FILTER (failure = 1 AND failures = 1) AS sole_failures
FROM rules LEFT JOIN checks USING (place)
GROUP BY rule_name
