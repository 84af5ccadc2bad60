WITH checked(table_name, is_bad) AS (
    SELECT 'stored_hotels', hotel_name IS NULL OR length(hotel_name) > 100 FROM stored_hotels
    UNION ALL
    SELECT 'stored_segments', ms_name IS NULL OR length(ms_name) > 50 OR ms_discount IS NULL FROM stored_segments
    UNION ALL
    SELECT 'stored_meals',
           meal_code IS NULL OR meal_cost IS NULL OR meal_descr IS NULL
           OR length(meal_code) > 2 OR length(meal_descr) > 100
    FROM stored_meals
    UNION ALL
    SELECT 'stored_room_types',
           room_code IS NULL OR length(room_code) > 3
           OR hotel_id IS NULL OR hotel_id NOT IN (SELECT hotel_id FROM stored_hotels)
    FROM stored_room_types
    UNION ALL
    SELECT 'stored_customers',
           c_first_name IS NULL OR c_last_name IS NULL OR length(c_first_name) > 50 OR length(c_last_name) > 50
           OR length(c_email) > 254 OR length(c_phone_no) > 20 OR length(c_credit_last) > 4
           OR country_id IS NOT NULL
              AND lower(strip_accents(country_id)) NOT IN (SELECT lower(strip_accents(country_id)) FROM countries)
    FROM stored_customers
    UNION ALL
    SELECT 'stored_reservations',
           deposit_type IS NULL OR reservation_status IS NULL OR customer_id IS NULL OR reserved_room_id IS NULL
           OR guest_adults IS NULL OR is_cancelled IS NULL
           OR arrival_date IS NULL OR booking_date IS NULL OR departure_date IS NULL
           OR length(deposit_type) > 20 OR length(reservation_status) > 20
           OR customer_id NOT IN (SELECT customer_id FROM stored_customers)
           OR reserved_room_id NOT IN (SELECT room_id FROM stored_room_types)
           OR ms_id IS NOT NULL AND ms_id NOT IN (SELECT ms_id FROM stored_segments)
           OR meal_id IS NOT NULL AND meal_id NOT IN (SELECT meal_id FROM stored_meals)
           OR assigned_room_id IS NOT NULL AND assigned_room_id NOT IN (SELECT room_id FROM stored_room_types)
    FROM stored_reservations
),
-- Each table, and a pattern for the names of the tables that must be sound for it to be published.
needs(table_name, pattern) AS (
    VALUES ('stored_hotels', 'hotels'), ('stored_segments', 'segments'), ('stored_meals', 'meals'),
           ('stored_room_types', 'room_types|hotels'), ('stored_customers', 'customers'), ('stored_reservations', '.')
)
SELECT
    table_name,
    (SELECT count(*) FROM checked c WHERE c.table_name = needs.table_name) AS row_count,
    (SELECT count(*) FROM checked c WHERE c.table_name = needs.table_name AND is_bad) AS bad_rows,
    NOT EXISTS (FROM checked c WHERE is_bad AND regexp_matches(c.table_name, pattern)) AS published
FROM needs
