WITH series AS (SELECT * FROM clean_lines WHERE side = 'landed'),
figures AS (
    SELECT area_code, try_cast(date AS INTEGER) AS year FROM sound_records
    WHERE regexp_full_match(date, ' *[+-]?[0-9]+ *') AND year IS NOT NULL
      AND regexp_full_match(value, ' *[+-]?[0-9]+ *') AND try_cast(value AS BIGINT) IS NOT NULL),
counts (table_name, row_count) AS (
    SELECT 'bronze_series', count(*) FROM sound_lines WHERE side = 'landed'
    UNION ALL SELECT 'bronze_population', count(*) FROM sound_records
    UNION ALL SELECT 'silver_series', count(*) FROM series
    UNION ALL SELECT 'silver_population', count(*) FROM figures
    UNION ALL SELECT 'gold_range_stats', 1
    UNION ALL SELECT 'gold_best_year', count(DISTINCT series_id) FROM series
        WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
    UNION ALL SELECT 'gold_series_population', count(*)
        FROM series s LEFT JOIN figures f ON f.year = s.year AND area_code = 'XX'
        WHERE series_id = 'PRS900000002' AND period = 'Q01')
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count FROM counts
