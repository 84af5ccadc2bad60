SELECT src_row, deposit_type, 0 AS guest_babies, adults AS guest_adults, false AS is_cancelled,
       NULL::INT AS days_waiting_list, booking_changes, total_of_special_requests AS special_req, adr
FROM staging_reservations
WHERE length(deposit_type) <= 20 AND adults IS NOT NULL
