SELECT tier, count(year) AS row_count, count(DISTINCT series_id) AS series_count,
       min(year) AS first_year, max(year) AS last_year
FROM (VALUES ('hot'), ('cold')) t (tier) LEFT JOIN clean_rows ON tier = if(year < 2021, 'cold', 'hot')
GROUP BY tier
