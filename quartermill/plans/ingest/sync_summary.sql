SELECT url, count(*) FILTER (status = 'downloaded') AS downloaded,
       count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status = 'failed') AS failed,
       coalesce(sum(fetched_size) FILTER (status = 'downloaded'), 0)::BIGINT AS bytes_downloaded
FROM listing_pages
LEFT JOIN (SELECT DISTINCT url, name FROM page_links) USING (url) LEFT JOIN listed_files USING (name)
GROUP BY url
