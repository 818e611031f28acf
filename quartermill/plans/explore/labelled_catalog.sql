SELECT series_id, sector_code, label AS sector_label
FROM series_catalog LEFT JOIN source_codes ON kind = 'sector' AND code = sector_code
