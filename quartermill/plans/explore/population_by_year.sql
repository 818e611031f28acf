SELECT * FROM latest_figures ORDER BY year, area_code
