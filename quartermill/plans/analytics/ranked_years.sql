SELECT series_id, year, round(sum(value), 6) AS total_value, count(*) AS row_count,
       count(DISTINCT period)::INTEGER AS quarter_count,
       (row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC, year))::INTEGER AS year_rank
FROM clean_quarters GROUP BY series_id, year
