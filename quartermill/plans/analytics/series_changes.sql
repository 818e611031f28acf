SELECT a.series_id, a.year, a.period, a.value,
       round(a.value - max(b.value) FILTER (b.t = a.t - 1), 6) AS quarter_change,
       round(a.value - max(b.value) FILTER (b.t = a.t - 4), 6) AS year_change,
       CASE WHEN count(*) FILTER (b.t > a.t - 4) = 4
            THEN round(sum(b.value) FILTER (b.t > a.t - 4), 6) END AS moving_sum
FROM calendar_values a JOIN calendar_values b ON b.series_id = a.series_id AND b.t BETWEEN a.t - 4 AND a.t
GROUP BY a.series_id, a.year, a.period, a.value
