WITH findings AS (
    SELECT reservation_id, unnest([
        if(departure_date < arrival_date, 'departs_before_arrival', NULL),
        if(booking_date > arrival_date, 'booked_after_arrival', NULL),
        if(adr < 0, 'negative_rate', NULL),
        if(guest_adults = 0 AND guest_children = 0 AND guest_babies = 0, 'no_guests', NULL),
        if(
            is_cancelled AND lower(strip_accents(reservation_status)) = 'check-out'
                OR NOT is_cancelled AND lower(strip_accents(reservation_status)) IN ('canceled', 'no-show'),
            'status_conflict', NULL
        ),
        if(reserved.hotel_id <> assigned.hotel_id, 'rooms_in_two_hotels', NULL)
    ]) AS rule_name
    FROM stored_reservations
    LEFT JOIN stored_room_types reserved ON reserved.room_id = reserved_room_id
    LEFT JOIN stored_room_types assigned ON assigned.room_id = assigned_room_id
)
SELECT * FROM findings WHERE rule_name IS NOT NULL
