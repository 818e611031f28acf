SELECT stddev_samp(population) AS stddev_population FROM clean_records
