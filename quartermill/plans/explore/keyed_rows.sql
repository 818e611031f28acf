SELECT raw.series_id, raw.year, raw.period, raw.value, raw.footnote_codes FROM typed_rows WHERE NOT lacks_key
