SELECT area_code, country.id AS country_id, country.value AS country_name, indicator.id AS indicator_id,
       date AS year_text, value AS population
FROM population_rows
