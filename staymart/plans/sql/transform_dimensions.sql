WITH {{dimensions}},
first_bookings AS (FROM bookings QUALIFY src_row = min(src_row) OVER (PARTITION BY name_key, email_key))
SELECT 'customer' AS dimension, b.name AS member, b.email AS qualifier, b.src_row AS first_src_row,
       g.customer_id AS member_id
FROM first_bookings b
JOIN guests g ON g.name_key IS NOT DISTINCT FROM b.name_key AND g.email_key IS NOT DISTINCT FROM b.email_key
UNION ALL SELECT 'market_segment', ms_name, NULL, first_row, ms_id FROM segments
UNION ALL SELECT 'distribution_channel', dc_name, NULL, first_row, dc_id FROM channels
UNION ALL SELECT 'meal', meal_code, NULL, first_row, meal_id FROM meals
UNION ALL SELECT 'customer_type', ct_code, NULL, first_row, ct_id FROM customer_types
UNION ALL SELECT 'hotel', hotel_name, NULL, first_row, hotel_id FROM hotels
UNION ALL SELECT 'room_type', room_code, hotel, src_row, room_id FROM rooms
UNION ALL
SELECT 'agent', agent_id::VARCHAR, NULL, min(src_row), agent_id
FROM bookings WHERE agent_id IS NOT NULL GROUP BY agent_id
UNION ALL
SELECT 'company', company_id::VARCHAR, NULL, min(src_row), company_id
FROM bookings WHERE company_id IS NOT NULL GROUP BY company_id
