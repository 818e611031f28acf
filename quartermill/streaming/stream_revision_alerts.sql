SELECT series_id, year, period, first(value ORDER BY published_at, delivery_id, line_no) AS original_value,
       last(value ORDER BY published_at, delivery_id, line_no) AS current_value,
       round(current_value - original_value, 6) AS revision, max(published_at) AS last_published_at
FROM usable_rows GROUP BY series_id, year, period HAVING original_value <> current_value
