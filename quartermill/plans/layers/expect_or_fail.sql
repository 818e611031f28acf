WITH offered (table_name, came_at, broken) AS (
    SELECT 'bronze_series', arrived_at, lacks_key FROM typed_rows
    UNION ALL SELECT 'bronze_population', fetched_at, date IS NULL OR value IS NULL FROM population_rows),
counts AS (
    SELECT table_name, count(*) FILTER (NOT broken AND came_at < '2025-07-01') AS vetted,
           count(came_at) AS everything, bool_or(broken) AS aborts
    FROM (VALUES ('bronze_series'), ('bronze_population')) t (table_name) LEFT JOIN offered USING (table_name)
    GROUP BY table_name)
SELECT table_name, 1 AS update_no, 'published' AS outcome, vetted AS rows_after FROM counts
UNION ALL SELECT table_name, 2, if(aborts, 'aborted', 'published'), if(aborts, vetted, everything) FROM counts
