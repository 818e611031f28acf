SELECT avg(population) AS mean_population FROM clean_records
