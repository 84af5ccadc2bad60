WITH {{messages}}
SELECT n.message_id AS new_message_id, c.message_id AS cancel_message_id, booking_ref,
       n.changed_at AS booked_at, c.changed_at AS cancelled_at, n.hotel, n.adr
FROM messages n JOIN messages c USING (booking_ref)
WHERE n.change_kind = 'new' AND c.change_kind = 'cancel'
    AND c.changed_at BETWEEN n.changed_at AND n.changed_at + INTERVAL 24 HOURS
