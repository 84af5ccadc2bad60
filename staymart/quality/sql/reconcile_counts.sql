WITH {{first_bookings}},
joined(match_rule, fact_rows) AS (
    SELECT 'natural', count(*) FROM bookings LEFT JOIN first_bookings USING (name_key, email_key)
    UNION ALL
    SELECT 'parsed', count(*) FROM bookings LEFT JOIN first_bookings USING (first_key, last_key, email_key)
)
SELECT match_rule, staging_rows, fact_rows, fact_rows - staging_rows AS extra_rows, fact_rows = staging_rows AS passed
FROM (SELECT *, (SELECT count(*) FROM staging_reservations) AS staging_rows FROM joined)
