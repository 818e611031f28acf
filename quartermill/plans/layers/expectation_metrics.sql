SELECT 'bronze_series' AS table_name, 'has_required_columns' AS rule, 'fail' AS action,
       count(*) AS checked, count(*) FILTER (lacks_key) AS violations FROM typed_rows
UNION ALL SELECT 'bronze_population', 'has_required_fields', 'fail',
       count(*), count(*) FILTER (date IS NULL OR value IS NULL) FROM population_rows
UNION ALL SELECT 'silver_series', 'valid_series_id', 'drop', count(*), count(*) - count(series_id) FROM typed_rows
UNION ALL SELECT 'silver_series', 'valid_year', 'drop', count(*), count(*) - count(year) FROM typed_rows
UNION ALL SELECT 'silver_series', 'valid_period', 'drop', count(*), count(*) - count(period) FROM typed_rows
UNION ALL SELECT 'silver_series', 'valid_value', 'drop', count(*), count(*) - count(value) FROM typed_rows
UNION ALL SELECT 'silver_population', 'valid_year', 'drop', count(*), count(*) - count(year) FROM typed_records
UNION ALL SELECT 'silver_population', 'valid_population', 'drop',
       count(*), count(*) - count(population) FROM typed_records
