WITH complete AS (
    SELECT series_id, year, round(sum(value), 6) AS total_value
    FROM current_quarters GROUP BY ALL HAVING count(*) = 4)
SELECT measure_code, duration_code, year,
       (row_number() OVER (
           PARTITION BY measure_code, duration_code, year ORDER BY total_value DESC, series_id))::INTEGER AS place,
       series_id, total_value
FROM complete JOIN series_catalog USING (series_id)
WHERE measure_code IS NOT NULL AND duration_code IS NOT NULL QUALIFY place <= 10
