placed AS (
    -- Every reservation with the hotel of its reserved room.
    SELECT r.*, hotel_id, (departure_date - arrival_date)::INT AS nights,
           coalesce(adr, 0)::DECIMAL(28, 2) * nights AS earned
    FROM stored_reservations r LEFT JOIN stored_room_types ON room_id = reserved_room_id
),
stays AS (FROM placed WHERE NOT is_cancelled AND nights > 0)
