SELECT file_name, series_id, year, period, value, footnote_codes FROM data_lines WHERE side = 'landed'
