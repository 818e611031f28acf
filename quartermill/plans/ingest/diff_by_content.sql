SELECT name,
       CASE WHEN l.content IS NULL THEN 'new' WHEN l.content = r.content THEN 'unchanged'
            WHEN octet_length(l.content) = octet_length(r.content) THEN 'edited' ELSE 'resized' END AS change,
       octet_length(r.content) AS remote_bytes, octet_length(l.content) AS landed_bytes
FROM remote_files r LEFT JOIN landed_files l USING (name)
WHERE r.content IS NOT NULL
