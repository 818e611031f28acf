WITH possible AS (
    SELECT series_id, duration_code, year, period, value, t FROM calendar_values JOIN series_catalog USING (series_id)
    WHERE (duration_code = '2' AND value > -100) OR (duration_code = '3' AND value > 0)),
levels AS (
    SELECT *, count(*) OVER so_far AS held,
           if(duration_code = '2', product(1 + value / 100) OVER so_far, value) AS level
    FROM possible WINDOW so_far AS (PARTITION BY series_id ORDER BY t)),
bases AS (
    SELECT series_id, avg(level) AS level, min(t) AS t, min(held) AS held
    FROM levels WHERE year = 2015 GROUP BY series_id HAVING count(*) = 4)
SELECT series_id, duration_code, year, period, 100 * l.level / b.level AS index_value
FROM levels l JOIN bases b USING (series_id) WHERE duration_code = '3' OR l.t - b.t = l.held - b.held
