SELECT series_id, year, period, value AS productivity_value, area_code, population
FROM clean_rows LEFT JOIN series_catalog USING (series_id) LEFT JOIN latest_figures USING (area_code, year)
