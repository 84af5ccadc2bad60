WITH {{messages}},
open_bookings AS (
    SELECT
        lower(strip_accents(hotel)) AS hotel_key,
        adr,
        coalesce(stays_in_weekend_nights, 0)::BIGINT + coalesce(stays_in_week_nights, 0) AS nights,
        list_position(
            list_transform(range(1, 13), lambda month: lower(monthname(make_date(2000, month, 1)))),
            lower(arrival_date_month)
        ) AS month_no,
        TRY(make_date(arrival_date_year, month_no, arrival_date_day_of_month)) AS arrival
    FROM latest_messages
    WHERE change_kind <> 'delete' AND is_canceled = 0 AND hotel IS NOT NULL AND arrival_date_year BETWEEN 1 AND 9999
)
SELECT hotel_key, date_trunc('month', arrival)::DATE AS arrival_month, count(*) AS bookings,
       sum(nights)::BIGINT AS nights, coalesce(sum(adr * nights), 0) AS revenue
FROM open_bookings WHERE arrival IS NOT NULL GROUP BY 1, 2
