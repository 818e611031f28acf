WITH named AS (
    SELECT column_name, count(*) AS file_count, min(landed_at) AS first_landed_at
    FROM (SELECT unnest(header) AS column_name, landed_at FROM sound_files WHERE side = 'landed') GROUP BY ALL),
cells AS (SELECT unnest(header) AS column_name, unnest(fields) AS cell FROM sound_lines WHERE side = 'landed')
SELECT column_name, file_count, count(nullif(cell, '')) AS filled, first_landed_at
FROM named LEFT JOIN cells USING (column_name) GROUP BY ALL
