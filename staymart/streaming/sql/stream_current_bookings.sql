WITH {{messages}}
SELECT booking_ref, message_id, changed_at, hotel, reservation_status, adr, message_count
FROM latest_messages WHERE change_kind <> 'delete'
