SELECT series_id, year, period, value, footnote_codes, isfinite(value) AS is_finite FROM clean_rows
