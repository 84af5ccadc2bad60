WITH {{bookings}}
SELECT arg_min(name, src_row) AS name, arg_min(email, src_row) AS email,
       count(*) AS occurrences, sum(history)::BIGINT AS total_bookings
FROM bookings GROUP BY name_key, email_key HAVING count(*) > 1 ORDER BY total_bookings DESC NULLS LAST
