WITH changed AS (
    SELECT * FROM parsed_responses WHERE document IS NOT NULL
    QUALIFY document::VARCHAR IS DISTINCT FROM
        lag(document::VARCHAR) OVER (PARTITION BY name ORDER BY fetched_at, response_id))
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY fetched_at, response_id))::INTEGER AS version_no,
       response_id, fetched_at
FROM changed
