SELECT src_row AS booking_ref, 'kept' AS action, * EXCLUDE (src_row)
FROM staging_reservations WHERE src_row NOT IN (SELECT booking_ref FROM booking_feed)
UNION ALL
SELECT booking_ref, if(booking_ref IN (SELECT src_row FROM staging_reservations), 'updated', 'inserted'),
       * EXCLUDE (message_id, booking_ref, change_kind, changed_at, sent_at)
FROM (
    FROM booking_feed QUALIFY row_number() OVER (PARTITION BY booking_ref ORDER BY changed_at DESC, message_id DESC) = 1
)
WHERE change_kind <> 'delete'
