SELECT name, text, octet_length(content) AS source_bytes, strlen(text) AS utf8_bytes,
       source_bytes <> utf8_bytes AS size_changes
FROM file_texts WHERE side = 'remote'
