WITH counts (layer, n) AS (
    SELECT 'bronze', count(*) FROM series_rows UNION ALL SELECT 'bronze', count(*) FROM population_rows
    UNION ALL SELECT 'silver', count(*) FROM clean_rows UNION ALL SELECT 'silver', count(*) FROM clean_records
    UNION ALL SELECT 'gold', count(*) FROM range_answer UNION ALL SELECT 'gold', count(*) FROM best_year_answer
    UNION ALL SELECT 'gold', count(*) FROM headline_answer)
SELECT coalesce(layer, 'total') AS layer, count(*)::INTEGER AS table_count, sum(n)::BIGINT AS row_count
FROM counts GROUP BY ROLLUP (layer)
