WITH {{bookings}}
SELECT arg_min(first_name, src_row) AS first_name, arg_min(last_name, src_row) AS last_name, count(*) AS occurrences
FROM bookings GROUP BY first_key, last_key HAVING count(*) > 1 ORDER BY occurrences DESC
