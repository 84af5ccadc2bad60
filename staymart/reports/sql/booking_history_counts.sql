SELECT r.reservation_id, r.customer_id,
       count(*) FILTER (NOT h.is_cancelled) AS prior_completed,
       count(*) FILTER (h.is_cancelled) AS prior_cancelled,
       max(h.reservation_status_date) FILTER (NOT h.is_cancelled) AS last_completed_date
FROM stored_reservations r
LEFT JOIN stored_reservations h
    ON h.customer_id = r.customer_id
    AND h.reservation_id <> r.reservation_id
    AND h.reservation_status_date < r.booking_date
WHERE r.customer_id IS NOT NULL AND r.booking_date IS NOT NULL
GROUP BY 1, 2
