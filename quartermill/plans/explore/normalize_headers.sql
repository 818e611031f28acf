SELECT written, column_name, count(*) AS uses
FROM (SELECT unnest(padded) AS written, unnest(header) AS column_name FROM data_files WHERE side = 'landed')
GROUP BY ALL
