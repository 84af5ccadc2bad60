WITH {{stays}}
SELECT grouping(hotel_id, ms_id, dc_id, deposit_type)::INT AS rolled_up, hotel_id, ms_id, dc_id, deposit_type,
       count(*) AS reservations, count(*) FILTER (is_cancelled) AS cancelled, cancelled / reservations AS cancel_rate,
       coalesce(sum(earned) FILTER (is_cancelled AND nights > 0), 0) AS lost_revenue
FROM placed WHERE is_cancelled IS NOT NULL
GROUP BY CUBE (hotel_id, ms_id, dc_id, deposit_type) HAVING count(*) > 0
