SELECT a.area_code, a.year, a.population,
       a.population / nullif(max(b.population) FILTER (b.year = a.year::BIGINT - 1), 0) - 1 AS growth,
       count(*)::INTEGER AS year_count, avg(b.population) AS mean_population,
       stddev_samp(b.population) AS stddev_population
FROM latest_figures a
JOIN latest_figures b ON b.area_code = a.area_code AND b.year BETWEEN a.year::BIGINT - 5 AND a.year
GROUP BY a.area_code, a.year, a.population
