WITH {{dimensions}},
checked_customers AS (
    SELECT customer_id, src_row, concat_ws(',',
        if(name IS NULL, 'c_first_name:required,c_last_name:required', NULL),
        if(length(first_name) > 50, 'c_first_name:length', NULL),
        if(length(last_name) > 50, 'c_last_name:length', NULL),
        if(length(email) > 254, 'c_email:length', NULL),
        if(length(phone_number) > 20, 'c_phone_no:length', NULL),
        if(repaired_country IS NOT NULL AND NOT EXISTS (
            FROM countries WHERE lower(strip_accents(country_id)) = lower(strip_accents(repaired_country))
        ), 'country_id:no_parent', NULL)
    ) AS reasons
    FROM guests
),
checked_reservations AS (
    SELECT r.*, concat_ws(',',
        if(customer_id IS NULL, 'customer_id:required', NULL),
        if(c.reasons <> '', 'customer_id:no_parent', NULL),
        if(length(ms_name) > 50, 'ms_id:no_parent', NULL),
        if(length(dc_name) > 50, 'dc_id:no_parent', NULL),
        if(length(meal_code) > 2, 'meal_id:no_parent', NULL),
        if(length(ct_code) > 50, 'ct_id:no_parent', NULL),
        if(reserved_room_id IS NULL, 'reserved_room_id:required', NULL),
        if(reserved_refused, 'reserved_room_id:no_parent', NULL),
        if(assigned_refused, 'assigned_room_id:no_parent', NULL),
        if(deposit_type IS NULL, 'deposit_type:required', NULL),
        if(length(deposit_type) > 20, 'deposit_type:length', NULL),
        if(reservation_status IS NULL, 'reservation_status:required', NULL),
        if(length(reservation_status) > 20, 'reservation_status:length', NULL),
        if(adults IS NULL, 'guest_adults:required', NULL),
        if(is_canceled IS NULL, 'is_cancelled:required', NULL),
        if(arrival_date IS NULL, 'arrival_date:required', NULL),
        if(year(TRY(arrival_date - lead_time)) BETWEEN 1 AND 9999, NULL, 'booking_date:required'),
        if(year(TRY(arrival_date + (stays_in_weekend_nights + stays_in_week_nights))) BETWEEN 1 AND 9999,
            NULL, 'departure_date:required'),
        if(babies IS NOT NULL AND guest_babies IS NULL, 'guest_babies:type', NULL),
        if(children IS NOT NULL AND guest_children IS NULL, 'guest_children:type', NULL),
        if(reservation_status_date IS NOT NULL AND status_date IS NULL, 'reservation_status_date:type', NULL)
    ) AS reasons
    FROM (
        SELECT resolved.*,
               reserved_room_id IS NOT NULL AND (length(reserved_room_code) > 3 OR length(h.hotel_name) > 100)
                   AS reserved_refused,
               assigned_room_id IS NOT NULL AND (length(assigned_room_code) > 3 OR length(h.hotel_name) > 100)
                   AS assigned_refused
        FROM resolved LEFT JOIN hotels h USING (hotel_key)
    ) r
    LEFT JOIN checked_customers c USING (customer_id)
),
refusals(table_name, src_row, reasons) AS (
    SELECT 'market_segment', first_row, 'ms_name:length' FROM segments WHERE length(ms_name) > 50
    UNION ALL SELECT 'distribution_channel', first_row, 'dc_name:length' FROM channels WHERE length(dc_name) > 50
    UNION ALL SELECT 'meal', first_row, 'meal_code:length' FROM meals WHERE length(meal_code) > 2
    UNION ALL SELECT 'customer_type', first_row, 'ct_code:length' FROM customer_types WHERE length(ct_code) > 50
    UNION ALL SELECT 'hotel', first_row, 'hotel_name:length' FROM hotels WHERE length(hotel_name) > 100
    UNION ALL SELECT 'room_type', src_row, 'room_code:length' FROM rooms WHERE length(room_code) > 3
    UNION ALL
    SELECT 'room_type', src_row, 'hotel_id:no_parent' FROM rooms JOIN hotels USING (hotel_key)
    WHERE length(hotel_name) > 100
    UNION ALL SELECT 'customer', src_row, reasons FROM checked_customers
    UNION ALL SELECT 'reservation', src_row, reasons FROM checked_reservations
    UNION ALL
    SELECT 'reservation_room', src_row, concat_ws(',',
        'reservation_id:no_parent',
        if(reserved_room_id IS NULL, 'reserved_room:required', NULL),
        if(reserved_refused, 'reserved_room:no_parent', NULL),
        if(assigned_refused, 'assigned_room:no_parent', NULL)
    )
    FROM checked_reservations WHERE reasons <> ''
)
SELECT table_name, rule, count(*) AS row_count, min(src_row) AS first_src_row
FROM (SELECT table_name, src_row, unnest(string_split(reasons, ',')) AS rule FROM refusals WHERE reasons <> '')
GROUP BY ALL
