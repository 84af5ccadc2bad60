WITH survivors AS (
    SELECT customer_id, first_value(customer_id) OVER (
        PARTITION BY lower(strip_accents(c_first_name)), lower(strip_accents(c_last_name)),
            lower(strip_accents(c_email))
        ORDER BY c_completed_book::BIGINT + c_cancelled_book DESC NULLS LAST, customer_id
    ) AS surviving_id
    FROM stored_customers WHERE c_first_name IS NOT NULL AND c_last_name IS NOT NULL AND c_email <> ''
)
SELECT reservation_id, r.customer_id AS old_customer_id, coalesce(surviving_id, r.customer_id) AS customer_id
FROM stored_reservations r LEFT JOIN survivors USING (customer_id)
