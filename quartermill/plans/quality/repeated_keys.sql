SELECT series_id, year, period, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT value) AS value_count, min(value) AS min_value, max(value) AS max_value
FROM usable_rows GROUP BY ALL HAVING count(*) > 1
