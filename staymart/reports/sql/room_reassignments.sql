SELECT reserved_room_id, assigned_room_id, r.hotel_id, r.room_code AS reserved_code, a.room_code AS assigned_code,
       count(*) AS reservations, count(*) / sum(count(*)) OVER (PARTITION BY reserved_room_id) AS reserved_share,
       avg(adr) AS mean_adr
FROM stored_reservations
JOIN stored_room_types r ON r.room_id = reserved_room_id
JOIN stored_room_types a ON a.room_id = assigned_room_id
WHERE NOT is_cancelled GROUP BY 1, 2, 3, 4, 5
