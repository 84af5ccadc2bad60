WITH {{bookings}}
SELECT reservation_id, NULL::BIGINT AS src_row, ms_id, reserved_room_id, arrival_date, adr FROM stored_reservations
UNION ALL
SELECT
    (SELECT coalesce(max(reservation_id), 0) FROM stored_reservations) + row_number() OVER (ORDER BY src_row),
    src_row,
    (SELECT min(ms_id) FROM stored_segments WHERE lower(strip_accents(ms_name)) = segment_key),
    (
        SELECT min(room_id) FROM stored_room_types JOIN stored_hotels USING (hotel_id)
        WHERE lower(strip_accents(room_code)) = reserved_key AND lower(strip_accents(hotel_name)) = hotel_key
    ),
    arrival_date,
    adr
FROM bookings WHERE arrival_date IS NOT NULL
