SELECT response_id, any_document::VARCHAR AS normalized,
       CASE WHEN normalized IS NOT NULL THEN min(response_id) OVER (PARTITION BY normalized) END AS same_as,
       record_count
FROM parsed_responses
