SELECT file_name, series_id, year, period, value, footnote_codes FROM sound_lines WHERE side = 'landed'
