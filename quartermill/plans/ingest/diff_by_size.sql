SELECT name,
       CASE WHEN l.content IS NULL THEN 'new' WHEN size IS NULL THEN 'size_unknown'
            ELSE 'size_differs' END AS reason,
       size AS remote_size, octet_length(l.content) AS landed_size
FROM remote_files LEFT JOIN landed_files l USING (name)
WHERE (size = octet_length(l.content)) IS NOT TRUE
