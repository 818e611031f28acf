SELECT DISTINCT url || name AS file_url, 'landing/' || name AS landing_path FROM page_links WHERE name LIKE 'pr.%'
