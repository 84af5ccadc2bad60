WITH {{csv_lines}}
SELECT f[3] AS country_id, f[1] AS country_name FROM country_lines WHERE outcome = 'loaded'
