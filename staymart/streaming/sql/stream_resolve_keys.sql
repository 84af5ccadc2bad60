WITH {{messages}},
located AS (
    SELECT *, (
        SELECT min(hotel_id) FROM stored_hotels WHERE lower(strip_accents(hotel_name)) = lower(strip_accents(hotel))
    ) AS hotel_id
    FROM messages WHERE change_kind <> 'delete'
),
resolved AS (
    SELECT
        message_id, booking_ref, hotel_id,
        (
            SELECT min(ms_id) FROM stored_segments
            WHERE lower(strip_accents(ms_name)) = lower(strip_accents(market_segment))
        ) AS ms_id,
        (
            SELECT min(meal_id) FROM stored_meals WHERE lower(strip_accents(meal_code)) = lower(strip_accents(meal))
        ) AS meal_id,
        (
            SELECT min(room_id) FROM stored_room_types r
            WHERE r.hotel_id = m.hotel_id AND lower(strip_accents(room_code)) = lower(strip_accents(reserved_room_type))
        ) AS reserved_room_id,
        (
            SELECT min(room_id) FROM stored_room_types r
            WHERE r.hotel_id = m.hotel_id AND lower(strip_accents(room_code)) = lower(strip_accents(assigned_room_type))
        ) AS assigned_room_id
    FROM located m
)
SELECT *, reserved_room_id IS NULL AS is_held FROM resolved
