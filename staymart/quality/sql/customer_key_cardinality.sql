WITH {{bookings}}
SELECT count(*) AS total_rows, count(DISTINCT name_key || '_' || email_key) AS distinct_customers FROM bookings
