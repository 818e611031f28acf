SELECT series_id, (t + 1) // 4 AS from_year, 'Q0' || ((t + 1) % 4 + 1) AS from_period,
       (resumes - 1) // 4 AS to_year, 'Q0' || ((resumes - 1) % 4 + 1) AS to_period, resumes - t - 1 AS quarter_count
FROM (SELECT series_id, t, lead(t) OVER (PARTITION BY series_id ORDER BY t) AS resumes FROM calendar_values)
WHERE resumes > t + 1
