WITH used (problem, code) AS (
    SELECT 'unknown_series', series_id FROM typed_rows
    UNION ALL SELECT 'unknown_period', period FROM typed_rows
    UNION ALL SELECT 'unknown_footnote',
        unnest(list_distinct([nullif(trim(c, ' '), '') FOR c IN string_split(footnote_codes, ',')])) FROM typed_rows
    UNION ALL SELECT 'unknown_area', area_code FROM series_catalog
    UNION ALL SELECT 'unused_series', series_id FROM series_catalog),
known (problem, code) AS (
    SELECT 'unknown_series', series_id FROM series_catalog
    UNION SELECT 'unknown_' || kind, code FROM source_codes WHERE kind IN ('period', 'footnote')
    UNION SELECT 'unknown_area', area_code FROM population_rows
    UNION SELECT 'unused_series', series_id FROM typed_rows)
SELECT problem, code, count(*) AS row_count
FROM used ANTI JOIN known USING (problem, code) WHERE code IS NOT NULL GROUP BY ALL
