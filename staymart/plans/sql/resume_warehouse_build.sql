WITH {{dimensions}}
SELECT hotel_name, count(*) AS reservations, count(DISTINCT customer_id) AS customers,
       count(DISTINCT reserved_room_id) AS room_types, coalesce(sum(adr), 0) AS adr_total
FROM resolved GROUP BY 1
