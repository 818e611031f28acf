WITH mended AS (
    SELECT *, translate(regexp_replace(raw.year, '^\s+|\s+$', '', 'g'), 'OoIl', '0011') AS year_text,
           rtrim(regexp_replace(raw.value, '^\s+|\s+$', '', 'g'), '*') AS value_text
    FROM typed_rows
    WHERE NOT lacks_key AND (value IS NULL OR (year BETWEEN 1900 AND 2100) IS NOT TRUE))
SELECT series_id, try_cast(year_text AS INTEGER) AS year, period,
       try_cast(replace(value_text, ',', '') AS DOUBLE) AS value, footnote_codes,
       file_name, delivery_id, line_no, raw.year AS written_year, raw.value AS written_value
FROM mended
WHERE regexp_full_match(year_text, '\+?\d+') AND try_cast(year_text AS INTEGER) BETWEEN 1900 AND 2100
  AND regexp_full_match(value_text, '[+-]?(\d{1,3}(,\d{3})+\.\d+|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|Infinity)|NaN')
