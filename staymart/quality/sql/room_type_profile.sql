WITH {{dimensions}},
spelled AS (
    SELECT DISTINCT role, hotel_name,
           first_value(room_code) OVER (PARTITION BY room_key ORDER BY src_row, role) AS room_type
    FROM room_mentions LEFT JOIN hotels USING (hotel_key)
)
SELECT DISTINCT room_type, count(hotel_name) AS hotel_count,
       string_agg(hotel_name, ',' ORDER BY lower(strip_accents(hotel_name))) AS hotels
FROM spelled GROUP BY role, room_type
