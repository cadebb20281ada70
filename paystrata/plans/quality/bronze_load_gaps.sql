-- uses: bronze_arrivals
SELECT table_name, lag(load_time) OVER (PARTITION BY table_name ORDER BY load_time) AS last_load,
       load_time AS next_load,
       floor((epoch_us(load_time) - epoch_us(last_load))
             / CASE table_name WHEN 'fact_bronze' THEN 15 * 60e6 ELSE 360 * 60e6 END - 0.5)::BIGINT AS missed_loads
FROM (SELECT DISTINCT table_name, load_time FROM bronze_arrivals)
QUALIFY missed_loads > 0
