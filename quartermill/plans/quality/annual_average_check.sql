SELECT *, round(annual - (q1 + q2 + q3 + q4) / 4, 6) AS gap,
       CASE WHEN gap IS NULL THEN 'incomplete' WHEN abs(gap) > 0.1 THEN 'mismatch' ELSE 'ok' END AS verdict
FROM (
    SELECT series_id, year, max(value) FILTER (period = 'Q01') AS q1, max(value) FILTER (period = 'Q02') AS q2,
           max(value) FILTER (period = 'Q03') AS q3, max(value) FILTER (period = 'Q04') AS q4,
           max(value) FILTER (period = 'Q05') AS annual
    FROM current_rows WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') GROUP BY ALL)
