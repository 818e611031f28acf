SELECT delivery_id, series_id, year, value AS productivity_value, population
FROM clean_rows LEFT JOIN series_catalog USING (series_id) LEFT JOIN latest_figures USING (area_code, year)
WHERE period = 'Q01'
