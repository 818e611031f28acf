SELECT DISTINCT ON (year) * FROM latest_figures ORDER BY year, population DESC, area_code
