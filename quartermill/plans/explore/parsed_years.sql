SELECT raw.year AS written, count(*) AS row_count, year FROM typed_rows GROUP BY ALL
