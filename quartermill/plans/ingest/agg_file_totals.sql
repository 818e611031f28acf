SELECT count(*) AS file_count, coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes,
       round_even(total_bytes / 1048576, 2) AS total_mb
FROM landed_files
