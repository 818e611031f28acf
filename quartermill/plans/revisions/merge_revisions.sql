SELECT series_id, year, period, value, footnote_codes, delivery_id, published_at FROM current_rows
