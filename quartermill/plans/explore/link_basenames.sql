SELECT url, href, name FROM page_links
