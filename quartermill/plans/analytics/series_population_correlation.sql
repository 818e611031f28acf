SELECT series_id, area_code, count(*) AS pair_count,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT population) > 1
            THEN corr(value, population) END AS correlation
FROM current_quarters JOIN series_catalog USING (series_id) JOIN latest_figures USING (area_code, year)
WHERE period = 'Q01' GROUP BY series_id, area_code HAVING count(*) >= 3
