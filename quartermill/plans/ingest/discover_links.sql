SELECT url, (row_number() OVER (PARTITION BY url ORDER BY position))::INTEGER AS link_no, name,
       url || name AS file_url
FROM page_links WHERE starts_with(name, 'pr.')
