SELECT 'bronze_population' AS table_name,
       'Records of the landed population documents, with every field' AS comment,
       'bronze' AS quality, 'raw' AS layer, count(*) AS row_count
FROM population_rows
