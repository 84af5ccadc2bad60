SELECT c.reservation_id, n.reservation_id AS next_reservation_id,
       (n.booking_date - c.reservation_status_date)::INT AS days_to_rebook, n.adr - c.adr AS adr_change
FROM stored_reservations c
LEFT JOIN stored_reservations n
    ON n.customer_id = c.customer_id
    AND n.reservation_id <> c.reservation_id
    AND n.booking_date > c.reservation_status_date
WHERE c.is_cancelled AND c.customer_id IS NOT NULL AND c.reservation_status_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.reservation_id ORDER BY n.booking_date, n.reservation_id) = 1
