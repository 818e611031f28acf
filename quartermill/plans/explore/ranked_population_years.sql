SELECT *, (row_number() OVER (PARTITION BY area_code ORDER BY population DESC, year))::INTEGER AS year_rank
FROM latest_figures
