{{bookings}},
first_bookings AS (FROM bookings QUALIFY src_row = min(src_row) OVER (PARTITION BY name_key, email_key))
