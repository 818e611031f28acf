WITH delivered AS (
    SELECT series_id, best_year AS delivered_year, total_value AS delivered_total FROM best_year_answer
    WHERE series_id NOT IN (SELECT series_id FROM clean_quarters WHERE NOT isfinite(value))),
counted_once AS (
    SELECT series_id, year AS current_year, round(sum(value), 6) AS current_total
    FROM current_quarters GROUP BY series_id, year
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY current_total DESC, year) = 1)
SELECT * FROM delivered JOIN counted_once USING (series_id) WHERE delivered_year <> current_year
