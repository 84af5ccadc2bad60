WITH {{first_bookings}}
SELECT b.src_row, c.src_row AS customer_src_row, coalesce(c.name_key = b.name_key, false) AS own_customer
FROM bookings b LEFT JOIN first_bookings c USING (first_key, last_key, email_key)
