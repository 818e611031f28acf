WITH offers AS (
    SELECT name AS file_name,
           CASE WHEN r.content IS NULL OR r.content = l.content THEN 'kept'
                WHEN name NOT IN (SELECT file_name FROM sound_files WHERE side = 'remote') THEN 'refused'
                WHEN l.content IS NULL THEN 'added' ELSE 'replaced' END AS action
    FROM landed_files l FULL JOIN (SELECT * FROM remote_files WHERE content IS NOT NULL) r USING (name)
    WHERE starts_with(name, 'pr.data.')),
actions AS (SELECT *, if(action IN ('kept', 'refused'), 'landed', 'remote') AS side FROM offers),
raw AS (SELECT side, file_name, count(*) AS lines FROM sound_lines GROUP BY ALL),
clean AS (
    SELECT side, file_name, count(*) AS lines, round(sum(value) FILTER (isfinite(value)), 6) AS total
    FROM clean_lines GROUP BY ALL)
SELECT file_name, action, coalesce(earlier.lines, 0) AS rows_before, coalesce(raw.lines, 0) AS rows_after,
       coalesce(clean.lines, 0) AS clean_rows, coalesce(total, 0) AS value_sum
FROM actions LEFT JOIN raw USING (side, file_name) LEFT JOIN clean USING (side, file_name)
LEFT JOIN (SELECT file_name, lines FROM raw WHERE side = 'landed') earlier USING (file_name)
