WITH best AS (
    SELECT series_id, year AS best_year, round(sum(value), 6) AS total_value,
           round(total_value - lead(total_value) OVER ranking, 6) AS margin
    FROM current_quarters GROUP BY series_id, year HAVING count(*) = 4
    WINDOW ranking AS (PARTITION BY series_id ORDER BY total_value DESC, year)
    QUALIFY row_number() OVER ranking = 1)
SELECT best.*, f.year AS population_year, f.population
FROM best LEFT JOIN series_catalog c USING (series_id)
ASOF LEFT JOIN latest_figures f ON f.area_code = c.area_code AND best_year >= f.year
