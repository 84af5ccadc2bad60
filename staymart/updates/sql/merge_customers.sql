WITH {{bookings}},
guests AS (
    FROM bookings WHERE name IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY first_key, last_key, email_key ORDER BY history DESC NULLS LAST, src_row
    ) = 1
)
SELECT
    coalesce(
        c.customer_id,
        coalesce(max(c.customer_id) OVER (), 0) + row_number() OVER (PARTITION BY c.customer_id ORDER BY src_row)
    ) AS customer_id,
    c.customer_id AS stored_id,
    src_row,
    if(src_row IS NULL, c.c_phone_no, phone_number) AS c_phone_no,
    if(src_row IS NULL, c.c_completed_book, previous_bookings_not_canceled) AS c_completed_book,
    if(src_row IS NULL, c.c_cancelled_book, previous_cancellations) AS c_cancelled_book
FROM stored_customers c
FULL JOIN guests
    ON first_key = lower(strip_accents(c_first_name))
    AND last_key = lower(strip_accents(c_last_name))
    AND email_key = lower(strip_accents(c_email))
