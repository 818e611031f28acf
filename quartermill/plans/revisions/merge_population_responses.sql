WITH figures AS (
    SELECT area_code, fetched_at, response_id, try_cast(record->>'date' AS INTEGER) AS year,
           try_cast(record->>'value' AS BIGINT) AS population
    FROM (SELECT area_code, fetched_at, response_id, unnest(items) AS record FROM parsed_responses)
    WHERE regexp_full_match(record->>'date', ' *[+-]?[0-9]+ *') AND year IS NOT NULL
      AND regexp_full_match(record->>'value', ' *[+-]?[0-9]+ *') AND population IS NOT NULL)
SELECT area_code, year, population, response_id,
       count(DISTINCT population) OVER (PARTITION BY area_code, year) AS value_count
FROM figures
QUALIFY row_number() OVER (
    PARTITION BY area_code, year ORDER BY fetched_at DESC, response_id DESC, population DESC) = 1
