SELECT raw.series_id AS written, count(*) AS row_count, series_id FROM typed_rows GROUP BY ALL
