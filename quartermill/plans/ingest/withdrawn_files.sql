SELECT name, octet_length(content) AS size, NOT EXISTS (FROM listing_pages WHERE html IS NULL) AS confirmed,
       name IN (SELECT name FROM remote_files) AS still_served
FROM landed_files WHERE name LIKE 'pr.data.%' AND name NOT IN (SELECT name FROM page_links)
