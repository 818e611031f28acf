SELECT series_id, year, period, value, footnote_codes FROM clean_rows WHERE year BETWEEN 1900 AND 2100
