WITH priced AS (
    SELECT reservation_id, reserved_room_id, quarter(arrival_date) AS season, adr
    FROM stored_reservations WHERE adr IS NOT NULL
),
quartiles AS (
    SELECT reserved_room_id, season,
           list(adr ORDER BY adr)[(count(*) + 3) // 4] AS q1, list(adr ORDER BY adr)[(3 * count(*) + 3) // 4] AS q3
    FROM priced GROUP BY 1, 2
)
SELECT reservation_id, reserved_room_id, adr, q1, q3, if(adr < q1, 'low', 'high') AS side
FROM priced JOIN quartiles USING (reserved_room_id, season)
WHERE adr NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
