WITH {{stays}},
guests AS (
    SELECT hotel_id, customer_id, count(*) OVER (PARTITION BY hotel_id) AS hotel_guests
    FROM placed WHERE NOT is_cancelled AND hotel_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.hotel_id AS hotel_id_a, b.hotel_id AS hotel_id_b, count(*) AS shared_guests,
       count(*) / (a.hotel_guests + b.hotel_guests - count(*)) AS jaccard
FROM guests a JOIN guests b ON a.customer_id = b.customer_id AND a.hotel_id < b.hotel_id
GROUP BY a.hotel_id, b.hotel_id, a.hotel_guests, b.hotel_guests
