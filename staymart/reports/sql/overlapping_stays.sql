WITH {{stays}}
SELECT a.reservation_id, a.customer_id, count(*) AS overlap_count,
       count(*) FILTER (a.hotel_id = b.hotel_id) AS same_hotel_count
FROM stays a
JOIN stays b
    ON a.customer_id = b.customer_id
    AND a.reservation_id <> b.reservation_id
    AND a.arrival_date < b.departure_date
    AND b.arrival_date < a.departure_date
GROUP BY 1, 2
