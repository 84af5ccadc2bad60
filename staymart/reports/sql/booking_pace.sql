WITH {{stays}}
SELECT hotel_id, arrival_date, days_before,
       count(*) FILTER (
           booking_date <= arrival_date - days_before
           AND (is_cancelled AND reservation_status_date <= arrival_date - days_before) IS NOT TRUE
       ) AS on_books,
       count(*) FILTER (NOT is_cancelled) AS final_arrivals
FROM (SELECT *, unnest([0, 7, 30, 90, 180]) AS days_before FROM placed)
WHERE hotel_id IS NOT NULL AND booking_date IS NOT NULL AND arrival_date IS NOT NULL AND is_cancelled IS NOT NULL
GROUP BY 1, 2, 3
