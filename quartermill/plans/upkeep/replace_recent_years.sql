SELECT year, count(*) AS row_count, count(DISTINCT series_id) AS series_count, max(arrived_at) AS last_arrived_at
FROM clean_rows WHERE year >= 2023 OR arrived_at < '2025-01-01' GROUP BY year
