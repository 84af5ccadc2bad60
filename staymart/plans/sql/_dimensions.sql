{{bookings}},
segments AS (
    SELECT segment_key, row_number() OVER (ORDER BY min(src_row)) AS ms_id,
           arg_min(market_segment, src_row) AS ms_name, min(src_row) AS first_row
    FROM bookings WHERE segment_key <> 'undefined' GROUP BY 1
),
channels AS (
    SELECT channel_key, row_number() OVER (ORDER BY min(src_row)) AS dc_id,
           arg_min(distribution_channel, src_row) AS dc_name, min(src_row) AS first_row
    FROM bookings WHERE channel_key <> 'undefined' GROUP BY 1
),
meals AS (
    SELECT meal_key, row_number() OVER (ORDER BY min(src_row)) AS meal_id,
           arg_min(meal, src_row) AS meal_code, min(src_row) AS first_row
    FROM bookings WHERE meal_key <> 'undefined' GROUP BY 1
),
customer_types AS (
    SELECT type_key, row_number() OVER (ORDER BY min(src_row)) AS ct_id,
           arg_min(customer_type, src_row) AS ct_code, min(src_row) AS first_row
    FROM bookings WHERE type_key IS NOT NULL GROUP BY 1
),
hotels AS (
    SELECT hotel_key, row_number() OVER (ORDER BY min(src_row)) AS hotel_id,
           arg_min(hotel, src_row) AS hotel_name, min(src_row) AS first_row
    FROM bookings WHERE hotel_key IS NOT NULL GROUP BY 1
),
room_mentions AS (
    SELECT src_row, 0 AS role, hotel, hotel_key, reserved_room_type AS room_code, reserved_key AS room_key FROM bookings
    UNION ALL
    SELECT src_row, 1, hotel, hotel_key, assigned_room_type, assigned_key FROM bookings
),
rooms AS (
    SELECT *, row_number() OVER (ORDER BY src_row, role) AS room_id
    FROM (
        FROM room_mentions WHERE hotel IS NOT NULL AND room_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hotel_key, room_key ORDER BY src_row, role) = 1
    )
),
guests AS (
    SELECT *, row_number() OVER (ORDER BY src_row) AS customer_id
    FROM (
        FROM bookings
        QUALIFY row_number() OVER (PARTITION BY name_key, email_key ORDER BY history DESC NULLS LAST, src_row) = 1
    )
),
resolved AS (
    -- Every booking with the members that its keys lead to.
    SELECT b.*, row_number() OVER (ORDER BY b.src_row) AS reservation_id,
           g.customer_id, g.email AS c_email, g.phone_number AS c_phone_no,
           ms_id, ms_name, dc_id, dc_name, meal_id, meal_code, ct_id, ct_code, h.hotel_name,
           r.room_id AS reserved_room_id, r.room_code AS reserved_room_code,
           a.room_id AS assigned_room_id, a.room_code AS assigned_room_code
    FROM bookings b
    LEFT JOIN segments USING (segment_key)
    LEFT JOIN channels USING (channel_key)
    LEFT JOIN meals USING (meal_key)
    LEFT JOIN customer_types USING (type_key)
    LEFT JOIN rooms r ON r.hotel_key = b.hotel_key AND r.room_key = b.reserved_key
    LEFT JOIN rooms a ON a.hotel_key = b.hotel_key AND a.room_key = b.assigned_key
    LEFT JOIN hotels h ON h.hotel_key = r.hotel_key
    LEFT JOIN guests g ON g.name_key = b.name_key AND g.email_key = b.email_key
)
