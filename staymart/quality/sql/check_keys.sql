WITH key_values AS (
    SELECT 'booking_feed' AS table_name, message_id AS first_id, count(*) AS row_count, message_id IS NULL AS has_null
    FROM booking_feed GROUP BY message_id
    UNION ALL
    SELECT 'stored_room_types', min(room_id), count(*), bool_or(hotel_id IS NULL OR room_code IS NULL)
    FROM stored_room_types GROUP BY hotel_id, lower(strip_accents(room_code))
    UNION ALL
    SELECT 'stored_customers', min(customer_id), count(*), bool_or((c_first_name || c_last_name || c_email) IS NULL)
    FROM stored_customers
    GROUP BY lower(strip_accents(c_first_name)), lower(strip_accents(c_last_name)), lower(strip_accents(c_email))
    UNION ALL
    SELECT 'stored_reservations', reservation_id, count(*), reserved_room_id IS NULL
    FROM stored_reservations GROUP BY reservation_id, reserved_room_id
)
SELECT * FROM key_values WHERE row_count > 1 OR has_null
