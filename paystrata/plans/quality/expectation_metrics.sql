-- uses: bronze_arrivals
WITH days AS (
    SELECT table_name, load_time::DATE AS load_date, count(*) AS input_rows, count(_rescued_data) AS rescued_rows,
           count(*) FILTER (_rescued_data IS NULL AND customer_id IS NULL) AS dropped_rows,
           count(customer_id) FILTER (_rescued_data IS NULL) AS passed_rows
    FROM bronze_arrivals
    GROUP BY ALL
)
SELECT *, dropped_rows / nullif(dropped_rows + passed_rows, 0) AS drop_rate FROM days
