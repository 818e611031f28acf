SELECT series_id, year, round(sum(value), 6) AS total_value FROM clean_quarters GROUP BY ALL
