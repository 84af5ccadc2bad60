WITH {{stays}},
booked AS (SELECT customer_id, count(*) AS total, count(*) FILTER (is_cancelled) AS dropped FROM placed GROUP BY 1),
stayed AS (
    SELECT customer_id, sum(nights) AS slept, sum(earned) AS paid, max(arrival_date) AS last_arrival
    FROM stays GROUP BY 1
),
favourites AS (
    SELECT customer_id, hotel_id AS favourite_hotel_id FROM stays WHERE hotel_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, hotel_id) = 1
)
SELECT customer_id, coalesce(total, 0) AS reservations, coalesce(dropped, 0) AS cancelled,
       coalesce(slept, 0)::BIGINT AS nights, coalesce(paid, 0) AS revenue, last_arrival, favourite_hotel_id,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM stored_customers
LEFT JOIN booked USING (customer_id)
LEFT JOIN stayed USING (customer_id)
LEFT JOIN favourites USING (customer_id)
