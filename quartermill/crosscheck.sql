-- Named subqueries that the DuckDB statements beside the queries share. Each uses only those above it.

typed_rows AS (
    SELECT trim(series_id, ' ') AS series_id,
           CASE WHEN regexp_full_match(r.year, ' *[+-]?[0-9]+ *') THEN try_cast(r.year AS INTEGER) END AS year,
           trim(period, ' ') AS period,
           CASE WHEN regexp_full_match(r.value, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
                THEN try_cast(r.value AS DOUBLE) END AS value,
           trim(footnote_codes, ' ') AS footnote_codes,
           file_name, delivery_id, line_no, published_at, arrived_at, r AS raw,
           r.series_id IS NULL OR r.year IS NULL OR r.period IS NULL AS lacks_key
    FROM series_rows r
)

clean_rows AS (
    SELECT * FROM typed_rows
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
)

clean_quarters AS (
    SELECT * FROM clean_rows WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
)

usable_rows AS (
    SELECT * FROM clean_rows WHERE isfinite(value)
)

current_rows AS (
    SELECT * FROM usable_rows
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period ORDER BY published_at DESC, delivery_id DESC, line_no DESC) = 1
)

current_quarters AS (
    SELECT series_id, year, period, value FROM current_rows WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
)

calendar_values AS (
    SELECT *, year * 4 + list_position(['Q01', 'Q02', 'Q03', 'Q04'], period) - 1 AS t
    FROM current_quarters WHERE year BETWEEN 1900 AND 2100
)

typed_records AS (
    SELECT area_code, value AS population, fetched_at,
           CASE WHEN regexp_full_match(date, ' *[+-]?[0-9]+ *') THEN try_cast(date AS INTEGER) END AS year
    FROM population_rows
)

clean_records AS (
    SELECT * FROM typed_records WHERE year IS NOT NULL AND population IS NOT NULL
)

latest_figures AS (
    SELECT area_code, year, population FROM clean_records WHERE area_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY fetched_at DESC, population DESC) = 1
)

range_answer AS (
    SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
    FROM clean_records WHERE 2013 <= year AND year <= 2018
)

best_year_answer AS (
    SELECT series_id, year AS best_year, round(sum(value), 6) AS total_value
    FROM clean_quarters GROUP BY series_id, year
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC, year) = 1
)

headline_answer AS (
    SELECT s.year, s.value AS productivity_value, p.population
    FROM clean_rows s LEFT JOIN clean_records p ON p.year = s.year AND p.area_code = 'XX'
    WHERE s.series_id = 'PRS900000002' AND s.period = 'Q01'
)

-- Decodes the entities that directory pages use in file names.
page_links AS (
    SELECT url, position, href, regexp_extract(href, '[^/]*$') AS name
    FROM (
        SELECT url, generate_subscripts(tags, 1) AS position, unnest(tags) AS tag
        FROM (
            SELECT url, regexp_extract_all(
                regexp_replace(html, '<!--.*?-->|<script.*?</script>', '', 'gis'),
                '(?i)<a\s(?:"[^"]*"|''[^'']*''|[^>])*>') AS tags
            FROM listing_pages)),
        LATERAL (SELECT regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1) AS quoted),
        LATERAL (SELECT replace(replace(trim(quoted, '"'''), '&#46;', '.'), '&amp;', '&') AS href)
    WHERE quoted <> ''
)

listed_files AS (
    SELECT name, octet_length(r.content) AS fetched_size, octet_length(l.content) AS landed_size,
           CASE WHEN r.size = landed_size THEN 'skipped'
                WHEN r.content IS NOT NULL THEN 'downloaded' ELSE 'failed' END AS status
    FROM (SELECT DISTINCT name FROM page_links WHERE starts_with(name, 'pr.'))
    LEFT JOIN remote_files r USING (name) LEFT JOIN landed_files l USING (name)
)

file_texts AS (
    SELECT *, coalesce(array_to_string(
        [chr(('0x' || digits)::INTEGER) FOR digits IN regexp_extract_all(hex(content), '..')], ''), '') AS text
    FROM (
        SELECT 'landed' AS side, name, content, landed_at FROM landed_files
        UNION ALL SELECT 'remote', name, content, NULL FROM remote_files WHERE content IS NOT NULL)
)

data_files AS (
    SELECT side, name AS file_name, landed_at, lines, coalesce(string_split(lines[1], chr(9)), []) AS padded,
           [regexp_replace(item, '^\s+|\s+$', '', 'g') FOR item IN padded] AS header
    FROM (
        SELECT *, [line FOR line IN regexp_split_to_array(text, '\r?\n|\r$') IF regexp_matches(line, '\S')] AS lines
        FROM file_texts WHERE starts_with(name, 'pr.data.'))
)

data_lines AS (
    SELECT *, nullif(fields[list_position(header, 'series_id')], '') AS series_id,
           nullif(fields[list_position(header, 'year')], '') AS year,
           nullif(fields[list_position(header, 'period')], '') AS period,
           nullif(fields[list_position(header, 'value')], '') AS value,
           nullif(fields[list_position(header, 'footnote_codes')], '') AS footnote_codes
    FROM (
        SELECT side, file_name, header, generate_subscripts(lines, 1) AS line_no,
               string_split(unnest(lines), chr(9)) AS fields
        FROM data_files)
    WHERE line_no > 1
)

sound_files AS (
    SELECT side, file_name, landed_at, header FROM data_files
    ANTI JOIN (SELECT * FROM data_lines WHERE series_id IS NULL OR year IS NULL OR period IS NULL)
        USING (side, file_name)
    WHERE list_unique(header) = len(header)
)

sound_lines AS (
    SELECT * FROM data_lines SEMI JOIN sound_files USING (side, file_name)
)

clean_lines AS (
    SELECT side, file_name, line_no, trim(series_id, ' ') AS series_id, try_cast(l.year AS INTEGER) AS year,
           trim(period, ' ') AS period, try_cast(l.value AS DOUBLE) AS value
    FROM sound_lines l
    WHERE regexp_full_match(l.year, ' *[+-]?[0-9]+ *') AND try_cast(l.year AS INTEGER) IS NOT NULL
      AND regexp_full_match(l.value, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
)

landed_documents AS (
    SELECT name AS file_name, try(json(decode(content))) AS document FROM landed_files
)

landed_records AS (
    SELECT file_name, generate_subscripts(items, 1)::INTEGER AS record_no, unnest(items) AS record
    FROM (SELECT file_name, json_extract(document, '$[1][*]') AS items FROM landed_documents)
    WHERE file_name LIKE 'population%.json'
)

sound_records AS (
    SELECT file_name, record->>'area_code' AS area_code, record->>'date' AS date, record->>'value' AS value,
           record->>'$.country.id' AS country_id
    FROM landed_records
    QUALIFY bool_and(date IS NOT NULL AND value IS NOT NULL) OVER (PARTITION BY file_name)
)

parsed_responses AS (
    SELECT *, try(json(body)) AS any_document, CASE WHEN status < 400 THEN any_document END AS document,
           CASE WHEN json_type(document, '$[1]') = 'ARRAY' THEN json_extract(document, '$[1][*]') END AS items,
           CASE WHEN any_document IS NOT NULL
                THEN coalesce(json_array_length(any_document, '$[1]'), 0)::INTEGER END AS record_count
    FROM api_responses
)

synced_documents AS (
    SELECT name, response_id,
           CASE WHEN r.document IS NULL THEN 'failed'
                WHEN r.document::VARCHAR = l.document::VARCHAR THEN 'skipped' ELSE 'downloaded' END AS status,
           CASE WHEN r.document IS NOT NULL THEN record_count END AS record_count
    FROM parsed_responses r LEFT JOIN landed_documents l ON l.file_name = r.name
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, response_id DESC) = 1
)
