WITH areas AS (
    SELECT sector_code, year, period, area_code, avg(value) AS growth
    FROM current_quarters JOIN series_catalog USING (series_id)
    WHERE duration_code = '2' AND sector_code IS NOT NULL GROUP BY ALL)
SELECT sector_code, a.year, period, count(*) AS area_count, avg(growth) AS mean_growth,
       weighted_avg(growth, population) AS weighted_growth
FROM areas a ASOF JOIN latest_figures f ON a.area_code = f.area_code AND a.year >= f.year
WHERE population > 0 GROUP BY sector_code, a.year, period
