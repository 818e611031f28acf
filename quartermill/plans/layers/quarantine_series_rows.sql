SELECT file_name, delivery_id, line_no, raw.series_id, raw.year, raw.period, raw.value,
       concat_ws(',',
           if(t.series_id IS NULL, 'valid_series_id', NULL), if(t.year IS NULL, 'valid_year', NULL),
           if(t.period IS NULL, 'valid_period', NULL), if(t.value IS NULL, 'valid_value', NULL),
           if(t.year BETWEEN 1900 AND 2100, NULL, 'plausible_year')) AS broken_rules
FROM typed_rows t WHERE broken_rules <> ''
