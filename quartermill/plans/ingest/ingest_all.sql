WITH attempts AS (
    SELECT name, list(status) AS statuses
    FROM (SELECT name, status FROM listed_files UNION ALL SELECT name, status FROM synced_documents)
    GROUP BY name)
SELECT name, if(name LIKE 'population%.json', 'Population', 'BLS') AS source,
       CASE WHEN content IS NULL THEN 'added' WHEN 'downloaded' IN statuses THEN 'replaced'
            WHEN 'skipped' IN statuses THEN 'skipped' WHEN 'failed' IN statuses THEN 'failed'
            ELSE 'untouched' END AS outcome
FROM landed_files FULL JOIN attempts USING (name)
WHERE content IS NOT NULL OR 'downloaded' IN statuses
