WITH judged AS (
    SELECT file_name, landed_at, 'bronze_series' AS table_name,
           file_name IN (SELECT file_name FROM sound_files WHERE side = 'landed') AS sound
    FROM data_files WHERE side = 'landed'
    UNION ALL
    SELECT file_name, landed_at, 'bronze_population',
           file_name IN (SELECT file_name FROM sound_records)
           OR coalesce(json_extract(document, '$[1]')::VARCHAR = '[]', false)
    FROM landed_documents JOIN landed_files ON name = file_name WHERE name LIKE 'population%.json'),
runs AS (SELECT unnest([1, 2, 3]) AS run_no),
offered AS (
    SELECT * FROM runs, judged WHERE run_no = 2 OR sound AND (run_no = 3 OR landed_at < '2025-10-01')),
verdicts AS (
    SELECT run_no, count(DISTINCT table_name) = 2 AND bool_and(sound) AS published
    FROM runs LEFT JOIN offered USING (run_no) GROUP BY run_no),
shown AS (SELECT *, max(if(published, run_no, NULL)) OVER (ORDER BY run_no) AS last_published FROM verdicts),
series AS (SELECT * FROM clean_lines JOIN offered USING (file_name) WHERE side = 'landed'),
figures AS (
    SELECT run_no, area_code, try_cast(date AS INTEGER) AS year FROM sound_records JOIN offered USING (file_name)
    WHERE regexp_full_match(date, ' *[+-]?[0-9]+ *') AND year IS NOT NULL
      AND regexp_full_match(value, ' *[+-]?[0-9]+ *') AND try_cast(value AS BIGINT) IS NOT NULL),
counts (last_published, table_name, row_count) AS (
    SELECT run_no, 'bronze_series', count(*) FROM sound_lines JOIN offered USING (file_name)
        WHERE side = 'landed' GROUP BY run_no
    UNION ALL SELECT run_no, 'bronze_population', count(*) FROM sound_records JOIN offered USING (file_name)
        GROUP BY run_no
    UNION ALL SELECT run_no, 'silver_series', count(*) FROM series GROUP BY run_no
    UNION ALL SELECT run_no, 'silver_population', count(*) FROM figures GROUP BY run_no
    UNION ALL SELECT run_no, 'gold_range_stats', 1 FROM runs
    UNION ALL SELECT run_no, 'gold_best_year', count(DISTINCT series_id) FROM series
        WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY run_no
    UNION ALL SELECT s.run_no, 'gold_series_population', count(*)
        FROM series s LEFT JOIN figures f ON f.run_no = s.run_no AND f.year = s.year AND area_code = 'XX'
        WHERE series_id = 'PRS900000002' AND period = 'Q01' GROUP BY s.run_no),
names AS (
    SELECT unnest(['bronze_series', 'bronze_population', 'silver_series', 'silver_population', 'gold_range_stats',
                   'gold_best_year', 'gold_series_population']) AS table_name),
unsound AS (SELECT run_no, table_name, count(*) AS files FROM offered WHERE NOT sound GROUP BY ALL)
SELECT run_no, table_name, if(published, 'published', 'aborted') AS outcome,
       coalesce(row_count, 0) AS row_count, coalesce(files, 0) AS unsound_files
FROM (SELECT * FROM shown, names)
LEFT JOIN counts USING (last_published, table_name) LEFT JOIN unsound USING (run_no, table_name)
