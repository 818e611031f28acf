WITH starts AS (
    SELECT * FROM usable_rows
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY series_id, year, period ORDER BY published_at, delivery_id, line_no))
SELECT series_id, year, period, (row_number() OVER in_time)::INTEGER AS version_no, value,
       published_at AS valid_from, lead(published_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY series_id, year, period ORDER BY published_at, delivery_id, line_no)
