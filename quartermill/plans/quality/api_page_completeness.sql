WITH held AS (
    SELECT area_code, fetched_at, response_id, len(items) AS n,
           if(json_type(document, '$[0]') = 'ARRAY', document->'$[0][0]', document->'$[0]') AS metadata
    FROM parsed_responses WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_code, page ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT area_code, count(n) AS pages_held,
       try_cast(last(metadata ORDER BY fetched_at, response_id)->>'pages' AS BIGINT) AS pages_expected,
       coalesce(sum(n), 0)::BIGINT AS records_held,
       try_cast(last(metadata ORDER BY fetched_at, response_id)->>'total' AS BIGINT) AS records_expected,
       (pages_held = pages_expected AND records_held = records_expected) IS TRUE AS complete
FROM (SELECT DISTINCT area_code FROM api_responses) LEFT JOIN held USING (area_code)
GROUP BY area_code
