SELECT series_id, year, period, value, footnote_codes FROM clean_rows
WHERE series_id = 'PRS900000002' AND period = 'Q01'
