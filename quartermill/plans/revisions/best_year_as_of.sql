WITH known AS (
    SELECT as_of, series_id, year, last(value ORDER BY published_at, delivery_id, line_no) AS value
    FROM clean_quarters
    JOIN (VALUES (DATE '2024-01-01'), (DATE '2025-01-01'), (DATE '2026-01-01')) d (as_of) ON published_at < as_of
    WHERE isfinite(value) GROUP BY as_of, series_id, year, period)
SELECT as_of, series_id, year AS best_year, round(sum(value), 6) AS total_value
FROM known GROUP BY as_of, series_id, year
QUALIFY row_number() OVER (PARTITION BY as_of, series_id ORDER BY total_value DESC, year) = 1
