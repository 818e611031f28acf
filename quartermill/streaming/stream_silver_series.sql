SELECT DISTINCT delivery_id, line_no, series_id, year, period, value, footnote_codes FROM clean_rows
