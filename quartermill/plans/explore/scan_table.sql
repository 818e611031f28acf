SELECT * FROM series_catalog
