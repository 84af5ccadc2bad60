WITH {{bookings}}
SELECT arg_min(name, src_row) AS name, arg_min(email, src_row) AS email, arrival_date_year,
       arg_min(arrival_date_month, src_row) AS arrival_date_month, arrival_date_day_of_month,
       count(DISTINCT reserved_key) AS distinct_reserved_types, count(DISTINCT assigned_key) AS distinct_assigned_types
FROM bookings
GROUP BY name_key, email_key, arrival_date_year, lower(strip_accents(arrival_date_month)), arrival_date_day_of_month
HAVING greatest(distinct_reserved_types, distinct_assigned_types) > 1
