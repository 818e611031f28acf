SELECT file_name,
       coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(header, n)], ','), '') AS missing,
       coalesce(array_to_string([n FOR n IN header IF NOT list_contains(expected, n)], ','), '') AS unexpected,
       list_unique(header) < len(header) AS collides, header <> expected AS drifted
FROM (SELECT *, ['series_id', 'year', 'period', 'value', 'footnote_codes'] AS expected FROM data_files)
WHERE side = 'landed'
