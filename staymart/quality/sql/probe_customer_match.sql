WITH {{first_bookings}}
SELECT b.src_row, c.src_row AS customer_src_row, b.name
FROM bookings b
LEFT JOIN first_bookings c
    ON c.first_key = split_part(b.name_key, ' ', 1)
    AND c.last_key = split_part(b.name_key, ' ', -1)
    AND c.email_key = b.email_key
