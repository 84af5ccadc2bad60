WITH {{bookings}},
known AS (SELECT lower(strip_accents(country_id)) FROM countries),
unknown_codes AS (
    SELECT arg_min(country, src_row) AS country, count(*) AS row_count, arg_min(repaired_country, src_row) AS repaired
    FROM bookings WHERE country IS NOT NULL AND country_key NOT IN (FROM known) GROUP BY country_key
)
SELECT *, repaired IS NOT NULL AND lower(strip_accents(repaired)) NOT IN (FROM known) AS still_unknown
FROM unknown_codes
