WITH latest AS (
    FROM booking_feed QUALIFY row_number() OVER (PARTITION BY booking_ref ORDER BY changed_at DESC, message_id DESC) = 1
),
synced AS (
    FROM staging_reservations ANTI JOIN latest ON src_row = booking_ref
    UNION ALL BY NAME
    SELECT booking_ref AS src_row, * FROM latest WHERE change_kind <> 'delete'
),
staging_reservations AS (FROM synced),
{{bookings}},
dated AS (SELECT *, TRY(arrival_date + (stays_in_weekend_nights + stays_in_week_nights)) AS departs FROM bookings)
SELECT src_row AS booking_ref, message_id, is_canceled <> 0 AS is_cancelled, arrival_date,
       CASE WHEN year(departs) BETWEEN 1 AND 9999 THEN departs END AS departure_date, adr
FROM dated
