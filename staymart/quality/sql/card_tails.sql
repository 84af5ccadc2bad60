WITH {{bookings}}
SELECT src_row, right(trim(credit_card, ' '), 4) AS trimmed_tail, card_digits AS digit_tail,
       trimmed_tail <> digit_tail AS differs
FROM bookings
