SELECT published_at::DATE AS published_day, count(*) AS row_count, count(*) FILTER (lacks_key) AS key_violations,
       count(*) - count(year) AS bad_years, count(*) - count(value) AS bad_values,
       count(*) FILTER (arrived_at > published_at + INTERVAL 24 HOURS) AS late_rows
FROM typed_rows GROUP BY published_day
