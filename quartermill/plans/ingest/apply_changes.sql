SELECT name,
       CASE WHEN l.content IS NULL THEN 'added' WHEN r.content <> l.content THEN 'replaced'
            ELSE 'kept' END AS action,
       octet_length(coalesce(r.content, l.content)) AS size, sha256(coalesce(r.content, l.content)) AS sha256
FROM remote_files r FULL JOIN landed_files l USING (name)
WHERE coalesce(r.content, l.content) IS NOT NULL
