WITH judged AS (
    SELECT response_id, name, fetched_at,
           CASE WHEN status IS NULL THEN 'no_answer' WHEN status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'not_json' WHEN items IS NULL THEN 'no_records'
                WHEN len([1 FOR r IN items IF (r->>'date') IS NULL OR (r->>'value') IS NULL]) > 0
                THEN 'missing_field' END AS reason
    FROM parsed_responses)
SELECT response_id, name, reason,
       lead(if(reason IS NULL, response_id, NULL) IGNORE NULLS)
           OVER (PARTITION BY name ORDER BY fetched_at, response_id) AS recovered_by
FROM judged QUALIFY reason IS NOT NULL
