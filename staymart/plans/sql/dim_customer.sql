WITH {{dimensions}}
SELECT customer_id, src_row, name, first_name AS c_first_name, last_name AS c_last_name, email AS c_email,
       phone_number AS c_phone_no, card_digits AS c_credit_last,
       previous_bookings_not_canceled AS c_completed_book, previous_cancellations AS c_cancelled_book,
       repaired_country AS country_id
FROM guests
