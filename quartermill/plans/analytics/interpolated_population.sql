WITH known AS (SELECT * FROM latest_figures WHERE population > 0 AND year BETWEEN 1900 AND 2100),
wanted AS (
    SELECT area_code, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM known GROUP BY area_code)
SELECT w.area_code, w.year,
       CASE WHEN a.year = w.year THEN a.population
            ELSE round(a.population * pow(b.population / a.population, (w.year - a.year) / (b.year - a.year)))::BIGINT
       END AS population,
       a.year <> w.year AS is_estimate
FROM wanted w
ASOF JOIN known a ON w.area_code = a.area_code AND w.year >= a.year
ASOF JOIN known b ON w.area_code = b.area_code AND w.year <= b.year
