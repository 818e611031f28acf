SELECT row_number() OVER (ORDER BY name) AS file_no, name, octet_length(content) AS size,
       round_even(size / 1024, 2) AS size_kb, if(name LIKE 'population%.json', 'Population', 'BLS') AS source
FROM landed_files ORDER BY name
