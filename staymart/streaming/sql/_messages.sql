messages AS (SELECT DISTINCT * FROM booking_feed),
latest_messages AS (
    SELECT *, count(*) OVER (PARTITION BY booking_ref) AS message_count FROM messages
    QUALIFY row_number() OVER (PARTITION BY booking_ref ORDER BY changed_at DESC, message_id DESC) = 1
)
