WITH {{dimensions}},
earlier_hotels AS (SELECT *, lower(strip_accents(hotel_name)) AS hotel_key FROM stored_hotels),
used_hotel_ids AS (SELECT hotel_id FROM stored_hotels UNION ALL SELECT hotel_id FROM stored_room_types),
all_hotels AS (
    FROM earlier_hotels
    UNION ALL
    SELECT (SELECT coalesce(max(hotel_id), 0) FROM used_hotel_ids) + row_number() OVER (ORDER BY first_row),
           hotel_name, hotel_key
    FROM hotels ANTI JOIN earlier_hotels USING (hotel_key)
),
all_rooms AS (
    SELECT room_id, room_id AS stored_room_id, room_code, hotel_id FROM stored_room_types
    UNION ALL
    SELECT (SELECT coalesce(max(room_id), 0) FROM stored_room_types) + row_number() OVER (ORDER BY room_id),
           NULL, room_code, hotel_id
    FROM rooms
    JOIN (SELECT hotel_key, min(hotel_id) AS hotel_id FROM all_hotels GROUP BY 1) h USING (hotel_key)
    WHERE NOT EXISTS (
        FROM stored_room_types s WHERE s.hotel_id = h.hotel_id AND lower(strip_accents(s.room_code)) = room_key
    )
)
SELECT all_rooms.*, hotel_name FROM all_rooms LEFT JOIN all_hotels USING (hotel_id)
