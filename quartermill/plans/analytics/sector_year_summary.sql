WITH totals AS (
    SELECT CASE grouping(sector_code, year) WHEN 0 THEN 'sector_year' WHEN 1 THEN 'sector' ELSE 'all' END AS level,
           sector_code, year, count(DISTINCT series_id) AS series_count, count(*) AS value_count,
           avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM current_quarters JOIN series_catalog USING (series_id) WHERE duration_code = '2'
    GROUP BY ROLLUP (sector_code, year) HAVING count(*) > 0)
SELECT level, sector_code, year, label AS sector_label, series_count, value_count, mean_value, stddev_value
FROM totals LEFT JOIN source_codes ON kind = 'sector' AND code = sector_code
