SELECT name, octet_length(content) AS size, round_even(size / 1024, 2) AS size_kb,
       round_even(size / 1048576, 2) AS size_mb
FROM landed_files
