WITH observations AS (
    SELECT series_id, nullif(round(last(value ORDER BY published_at, delivery_id, line_no)
                                   - first(value ORDER BY published_at, delivery_id, line_no), 6), 0) AS moved
    FROM usable_rows GROUP BY series_id, year, period)
SELECT measure_code, duration_code, count(*) AS observation_count, count(moved) AS revised_count,
       avg(moved) AS mean_revision, avg(abs(moved)) AS mean_absolute_revision,
       sqrt(var_samp(moved) / count(moved)) AS standard_error
FROM observations LEFT JOIN series_catalog USING (series_id) GROUP BY measure_code, duration_code
