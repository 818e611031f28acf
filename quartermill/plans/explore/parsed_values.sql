SELECT raw.value AS written, count(*) AS row_count, value FROM typed_rows GROUP BY ALL
