SELECT written, count(*) AS row_count,
       CASE WHEN regexp_full_match(written, ' *[+-]?[0-9]+ *') THEN try_cast(written AS BIGINT) END AS population
FROM (SELECT unnest(items)->>'value' AS written FROM parsed_responses) GROUP BY written
