-- The streamed customer dimension without its keys, which depend on the order of delivery.
SELECT message_id, name, email AS c_email, phone_number AS c_phone_no,
       right(regexp_replace(credit_card, '[^0-9]', '', 'g'), 4) AS c_credit_last,
       previous_bookings_not_canceled AS c_completed_book, previous_cancellations AS c_cancelled_book,
       CASE lower(strip_accents(country)) WHEN 'cn' THEN 'CHN' WHEN 'tmp' THEN 'TLS' ELSE nullif(country, '') END
           AS country_id
FROM booking_feed
WHERE change_kind <> 'delete'
QUALIFY row_number() OVER (
    PARTITION BY lower(strip_accents(name)), lower(strip_accents(email))
    ORDER BY previous_bookings_not_canceled::BIGINT + previous_cancellations DESC NULLS LAST, message_id
) = 1
