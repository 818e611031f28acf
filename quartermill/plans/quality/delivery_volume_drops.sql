SELECT *, (2 * line_count < baseline) IS TRUE AS sudden_drop
FROM (
    SELECT file_name, delivery_id, count(DISTINCT line_no) AS line_count,
           CASE WHEN count(*) OVER earlier >= 2 THEN min(line_count) OVER earlier END AS baseline
    FROM series_rows GROUP BY file_name, delivery_id
    WINDOW earlier AS (
        PARTITION BY file_name ORDER BY min(published_at), delivery_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
