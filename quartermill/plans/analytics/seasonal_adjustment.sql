WITH swings AS (
    SELECT a.series_id, a.period, a.value - sum(b.value * if(abs(a.t - b.t) = 2, 1, 2)) / 8 AS swing
    FROM calendar_values a JOIN calendar_values b ON b.series_id = a.series_id AND b.t BETWEEN a.t - 2 AND a.t + 2
    WHERE a.series_id IN (SELECT series_id FROM series_catalog WHERE seasonal = 'U')
    GROUP BY a.series_id, a.t, a.period, a.value HAVING count(*) = 5),
factors AS (
    SELECT series_id, period, avg(swing) - avg(avg(swing)) OVER (PARTITION BY series_id) AS factor
    FROM swings GROUP BY series_id, period QUALIFY count(*) OVER (PARTITION BY series_id) = 4)
SELECT series_id, year, period, value, factor, value - factor AS adjusted
FROM calendar_values JOIN factors USING (series_id, period)
