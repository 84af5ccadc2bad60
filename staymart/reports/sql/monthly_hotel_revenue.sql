WITH {{stays}},
monthly AS (
    SELECT hotel_id, date_trunc('month', arrival_date + night::INT)::DATE AS month_start, count(*) AS room_nights,
           coalesce(sum(adr), 0) AS revenue, avg(adr) AS average_rate
    FROM (SELECT *, unnest(range(nights)) AS night FROM stays WHERE hotel_id IS NOT NULL)
    GROUP BY ALL
)
SELECT m.hotel_id, hotel_name, m.month_start, m.room_nights, m.revenue, m.average_rate,
       sum(m.revenue) OVER (PARTITION BY m.hotel_id, year(m.month_start) ORDER BY m.month_start) AS ytd_revenue,
       p.revenue AS prior_year_revenue
FROM monthly m
LEFT JOIN stored_hotels USING (hotel_id)
LEFT JOIN monthly p ON p.hotel_id = m.hotel_id AND p.month_start + INTERVAL 1 YEAR = m.month_start
