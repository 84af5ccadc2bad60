WITH {{stays}},
occupied AS (
    SELECT hotel_id, arrival_date + unnest(range(nights))::INT AS night,
           coalesce(guest_adults, 0)::BIGINT + coalesce(guest_children, 0) + coalesce(guest_babies, 0) AS party
    FROM stays WHERE hotel_id IS NOT NULL
),
calendar AS (
    SELECT hotel_id, opening + unnest(range(closing - opening + 1))::INT AS night
    FROM (SELECT hotel_id, min(night) AS opening, max(night) AS closing FROM occupied GROUP BY 1)
)
SELECT hotel_id, night, count(party) AS rooms, coalesce(sum(party), 0)::BIGINT AS guests,
       avg(count(party)) OVER (PARTITION BY hotel_id ORDER BY night ROWS 6 PRECEDING) AS rooms_avg_7
FROM calendar LEFT JOIN occupied USING (hotel_id, night)
GROUP BY 1, 2
