WITH {{dimensions}},
{{messages}},
earlier_hotels AS (
    SELECT lower(strip_accents(hotel_name)) AS hotel_key, min(hotel_id) AS hotel_id,
           arg_min(hotel_name, hotel_id) AS stored_name
    FROM stored_hotels GROUP BY 1
),
earlier_rooms AS (
    SELECT hotel_key, lower(strip_accents(room_code)) AS room_key
    FROM stored_room_types JOIN earlier_hotels USING (hotel_id)
),
held AS (
    FROM (
        SELECT message_id, booking_ref, lower(strip_accents(hotel)) AS hotel_key,
               lower(strip_accents(reserved_room_type)) AS room_key
        FROM messages WHERE change_kind <> 'delete'
    )
    ANTI JOIN earlier_rooms USING (hotel_key, room_key)
)
SELECT message_id, booking_ref, coalesce(stored_name, hotel_name) AS hotel_name, room_id IS NOT NULL AS released
FROM held
LEFT JOIN rooms USING (hotel_key, room_key)
LEFT JOIN earlier_hotels USING (hotel_key)
LEFT JOIN hotels USING (hotel_key)
