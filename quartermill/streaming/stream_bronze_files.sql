SELECT file_name, if(s.header IS NULL, 'refused', 'loaded') AS state,
       if(s.header IS NULL, 0, len(lines[2:])) AS row_count
FROM data_files LEFT JOIN sound_files s USING (side, file_name) WHERE side = 'landed'
