WITH {{bookings}},
known_rooms AS (
    SELECT lower(strip_accents(hotel_name)) AS in_hotel, lower(strip_accents(room_code)) AS code
    FROM stored_room_types JOIN stored_hotels USING (hotel_id)
),
trials(lookup_name, is_absent, matches) AS (
    SELECT 'hotel', hotel IS NULL,
           (SELECT count(*) FROM stored_hotels WHERE lower(strip_accents(hotel_name)) = hotel_key)
    FROM bookings
    UNION ALL
    SELECT 'market_segment', coalesce(segment_key = 'undefined', true),
           (SELECT count(*) FROM stored_segments WHERE lower(strip_accents(ms_name)) = segment_key)
    FROM bookings
    UNION ALL
    SELECT 'meal', coalesce(meal_key = 'undefined', true),
           (SELECT count(*) FROM stored_meals WHERE lower(strip_accents(meal_code)) = meal_key)
    FROM bookings
    UNION ALL
    SELECT 'country', repaired_country IS NULL,
           (SELECT count(*) FROM countries
            WHERE lower(strip_accents(country_id)) = lower(strip_accents(repaired_country)))
    FROM bookings
    UNION ALL
    SELECT 'reserved_room', hotel IS NULL OR reserved_key IS NULL,
           (SELECT count(*) FROM known_rooms WHERE in_hotel = hotel_key AND code = reserved_key)
    FROM bookings
    UNION ALL
    SELECT 'assigned_room', hotel IS NULL OR assigned_key IS NULL,
           (SELECT count(*) FROM known_rooms WHERE in_hotel = hotel_key AND code = assigned_key)
    FROM bookings
)
SELECT
    lookup_name,
    count(*) FILTER (is_absent) AS absent,
    count(*) FILTER (NOT is_absent AND matches = 0) AS missed,
    count(*) FILTER (NOT is_absent AND matches = 1) AS matched,
    count(*) FILTER (NOT is_absent AND matches > 1) AS ambiguous,
    (absent + missed + coalesce(sum(matches) FILTER (NOT is_absent), 0))::BIGINT AS joined_rows
FROM unnest(['hotel', 'market_segment', 'meal', 'country', 'reserved_room', 'assigned_room']) AS lookups(lookup_name)
LEFT JOIN trials USING (lookup_name)
GROUP BY 1
