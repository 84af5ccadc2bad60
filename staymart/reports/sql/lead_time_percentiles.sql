SELECT ms_id, is_cancelled, count(*) AS reservations, avg(ahead) AS mean_days, quantile_cont(ahead, 0.5) AS median_days,
       quantile_cont(ahead, 0.9) AS p90_days, max(ahead)::INT AS max_days
FROM (SELECT *, arrival_date - booking_date AS ahead FROM stored_reservations)
WHERE ahead >= 0 GROUP BY ALL
