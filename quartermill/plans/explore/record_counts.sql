SELECT response_id, coalesce(record_count, 0) AS record_count FROM parsed_responses
