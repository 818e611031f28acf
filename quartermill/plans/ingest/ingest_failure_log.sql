SELECT 'page' AS kind, url AS name, 'no_listing' AS reason, NULL::INTEGER AS http_status, false AS old_copy_kept,
       'the directory page could not be fetched' AS detail
FROM listing_pages WHERE html IS NULL
UNION ALL
SELECT 'file', name, if(served, 'download_failed', 'dead_link'), NULL, landed_size IS NOT NULL,
       if(served, 'the server sent no content', 'a page lists the file, but the server does not have it')
FROM (SELECT *, name IN (SELECT name FROM remote_files) AS served FROM listed_files) WHERE status = 'failed'
UNION ALL
SELECT 'document', r.name,
       CASE WHEN r.status IS NULL THEN 'no_answer' WHEN r.status >= 400 THEN 'http_error' ELSE 'not_json' END,
       r.status, r.name IN (SELECT name FROM landed_files),
       CASE WHEN r.status IS NULL THEN 'the service did not answer'
            WHEN r.status >= 400 THEN 'the service answered ' || r.status
            ELSE 'the body is missing or is not valid JSON' END
FROM synced_documents d JOIN api_responses r USING (response_id) WHERE d.status = 'failed'
