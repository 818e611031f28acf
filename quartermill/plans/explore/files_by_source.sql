SELECT if(name LIKE 'population%.json', 'Population', 'BLS') AS source, count(*) AS file_count,
       sum(octet_length(content))::BIGINT AS total_bytes
FROM landed_files GROUP BY source
