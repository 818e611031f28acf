SELECT area_code, count(counted)::INTEGER AS year_count, avg(counted) AS mean_population,
       stddev_samp(counted) AS stddev_population
FROM (SELECT area_code, if(year BETWEEN 2013 AND 2018, population, NULL) AS counted FROM latest_figures)
GROUP BY area_code
