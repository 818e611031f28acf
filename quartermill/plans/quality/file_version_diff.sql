SELECT file_name, series_id, year, period,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       old_value, new_value
FROM (
    SELECT file_name, series_id, year, period, arg_max(value, line_no) FILTER (side = 'landed') AS old_value,
           arg_max(value, line_no) FILTER (side = 'remote') AS new_value
    FROM clean_lines WHERE isfinite(value) GROUP BY ALL)
WHERE old_value IS DISTINCT FROM new_value
  AND file_name IN (SELECT file_name FROM sound_files GROUP BY file_name HAVING count(*) = 2)
