SELECT area_code, year, population FROM clean_records
