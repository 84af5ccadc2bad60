WITH {{stays}},
-- A trip starts with an arrival that no earlier stay reaches.
starts AS (
    SELECT DISTINCT customer_id, arrival_date AS trip_start FROM stays s
    WHERE NOT EXISTS (
        FROM stays e
        WHERE e.customer_id = s.customer_id AND e.arrival_date < s.arrival_date AND e.departure_date >= s.arrival_date
    )
),
trips AS (
    SELECT s.customer_id, trip_start, max(departure_date) AS trip_end, count(*) AS stays, sum(earned) AS revenue
    FROM stays s ASOF JOIN starts t ON t.customer_id = s.customer_id AND s.arrival_date >= t.trip_start
    GROUP BY 1, 2
)
SELECT customer_id, (row_number() OVER in_time)::INT AS trip_no, trip_start, trip_end, stays, revenue,
       (trip_start - lag(trip_end) OVER in_time)::INT AS days_since_last
FROM trips
WINDOW in_time AS (PARTITION BY customer_id ORDER BY trip_start)
