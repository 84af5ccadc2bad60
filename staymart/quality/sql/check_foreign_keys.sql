WITH unmatched(table_name, column_name, row_id, missing_value) AS (
    SELECT 'stored_customers', 'country_id', customer_id, country_id FROM stored_customers
    WHERE lower(strip_accents(country_id)) NOT IN (SELECT lower(strip_accents(country_id)) FROM countries)
    UNION ALL
    SELECT 'stored_room_types', 'hotel_id', room_id, hotel_id FROM stored_room_types
    WHERE hotel_id NOT IN (SELECT hotel_id FROM stored_hotels)
    UNION ALL
    SELECT 'stored_reservations', 'customer_id', reservation_id, customer_id FROM stored_reservations
    WHERE customer_id NOT IN (SELECT customer_id FROM stored_customers)
    UNION ALL
    SELECT 'stored_reservations', 'ms_id', reservation_id, ms_id FROM stored_reservations
    WHERE ms_id NOT IN (SELECT ms_id FROM stored_segments)
    UNION ALL
    SELECT 'stored_reservations', 'meal_id', reservation_id, meal_id FROM stored_reservations
    WHERE meal_id NOT IN (SELECT meal_id FROM stored_meals)
    UNION ALL
    SELECT 'stored_reservations', 'reserved_room_id', reservation_id, reserved_room_id FROM stored_reservations
    WHERE reserved_room_id NOT IN (SELECT room_id FROM stored_room_types)
    UNION ALL
    SELECT 'stored_reservations', 'assigned_room_id', reservation_id, assigned_room_id FROM stored_reservations
    WHERE assigned_room_id NOT IN (SELECT room_id FROM stored_room_types)
)
SELECT * FROM unmatched WHERE missing_value IS NOT NULL
