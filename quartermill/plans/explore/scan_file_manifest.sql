SELECT name, octet_length(content) AS size FROM landed_files
