WITH {{dimensions}},
cells AS (
    SELECT unnest([
        ('hotel', r.hotel, hotel_name), ('market_segment', r.market_segment, ms_name),
        ('distribution_channel', r.distribution_channel, dc_name), ('meal', r.meal, meal_code),
        ('customer_type', r.customer_type, ct_code),
        ('reserved_room_type', r.reserved_room_type, reserved_room_code),
        ('assigned_room_type', r.assigned_room_type, assigned_room_code),
        ('name', r.name, g.name), ('email', r.email, g.email), ('phone_number', r.phone_number, g.phone_number),
        ('country', r.country, g.repaired_country)
    ]::STRUCT(column_name TEXT, staged TEXT, kept TEXT)[], recursive := true)
    FROM resolved r LEFT JOIN guests g USING (customer_id)
),
fates AS (
    SELECT column_name, CASE
        WHEN staged IS NOT DISTINCT FROM kept THEN 'same'
        WHEN kept IS NULL THEN 'lost'
        WHEN lower(strip_accents(staged)) = lower(strip_accents(kept)) THEN 'respelled'
        ELSE 'replaced'
    END AS fate
    FROM cells
)
SELECT column_name, count(*) FILTER (fate = 'same') AS same, count(*) FILTER (fate = 'respelled') AS respelled,
       count(*) FILTER (fate = 'replaced') AS replaced, count(*) FILTER (fate = 'lost') AS lost
FROM fates GROUP BY 1
