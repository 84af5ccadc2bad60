WITH {{csv_lines}},
listed AS (SELECT f[3] AS code, f[1] AS name FROM country_lines WHERE outcome = 'loaded')
SELECT coalesce(c.country_id, code) AS country_id, if(code IS NULL, c.country_name, name) AS country_name, CASE
    WHEN c.country_id IS NULL THEN 'inserted'
    WHEN code IS NOT NULL AND name IS DISTINCT FROM c.country_name THEN 'updated'
    ELSE 'kept'
END AS action
FROM countries c FULL JOIN listed ON lower(strip_accents(code)) = lower(strip_accents(c.country_id))
