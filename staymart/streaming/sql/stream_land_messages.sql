WITH {{messages}}
SELECT message_id, booking_ref, change_kind, changed_at, make_timestamp(epoch_us(changed_at))::DATE AS change_date,
       sent_at > changed_at + INTERVAL 24 HOURS AS is_late
FROM messages
