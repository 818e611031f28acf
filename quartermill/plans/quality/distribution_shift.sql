WITH shares AS (
    SELECT DISTINCT duration_code, year::BIGINT AS year, value,
           count(*) OVER (PARTITION BY duration_code, year) AS n,
           cume_dist() OVER (PARTITION BY duration_code, year ORDER BY value) AS share
    FROM current_quarters JOIN series_catalog USING (series_id) WHERE duration_code IS NOT NULL),
sizes AS (SELECT DISTINCT duration_code, year, n FROM shares),
points AS (SELECT duration_code, year + unnest([0, 1]) AS year, value FROM shares),
distances AS (
    SELECT p.duration_code, p.year, max(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) AS distance
    FROM points p
    ASOF LEFT JOIN shares a ON a.duration_code = p.duration_code AND a.year = p.year AND p.value >= a.value
    ASOF LEFT JOIN shares b ON b.duration_code = p.duration_code AND b.year = p.year - 1 AND p.value >= b.value
    GROUP BY ALL)
SELECT d.duration_code, d.year::INTEGER AS year, a.n AS value_count, b.n AS previous_count, distance
FROM distances d JOIN sizes a USING (duration_code, year)
JOIN sizes b ON b.duration_code = d.duration_code AND b.year = d.year - 1
