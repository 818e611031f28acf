WITH earlier AS (
    SELECT series_id, year AS previous_year, round(sum(value), 6) AS previous_total
    FROM clean_quarters WHERE arrived_at < '2025-01-01' GROUP BY series_id, year
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY previous_total DESC, year) = 1)
SELECT * FROM best_year_answer LEFT JOIN earlier USING (series_id)
