SELECT area_code, year, population FROM clean_records WHERE 2013 <= year AND year <= 2018
