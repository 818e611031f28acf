SELECT count(*) AS figure_count, avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM latest_figures WHERE 2013 <= year AND year <= 2018
