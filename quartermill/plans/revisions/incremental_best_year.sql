WITH best AS (
    SELECT series_id, year AS best_year, round(sum(value), 6) AS total_value
    FROM current_quarters GROUP BY series_id, year
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC, year) = 1),
batches AS (
    SELECT series_id, least(greatest(year(max(arrived_at)) - 2022, 1), 3)::INTEGER AS last_batch
    FROM usable_rows GROUP BY series_id)
SELECT * FROM best JOIN batches USING (series_id)
