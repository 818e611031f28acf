SELECT series_id, year, period, value, footnote_codes FROM clean_quarters
