WITH used AS (
    SELECT *, min(message_id) OVER (PARTITION BY lower(strip_accents(name)), lower(strip_accents(email))) AS guest_ref
    FROM booking_feed WHERE change_kind <> 'delete' AND name IS NOT NULL AND email IS NOT NULL
),
moments AS (FROM used QUALIFY row_number() OVER (PARTITION BY guest_ref, changed_at ORDER BY message_id DESC) = 1),
changes AS (
    FROM moments
    QUALIFY [phone_number, country]
        IS DISTINCT FROM lag([phone_number, country]) OVER (PARTITION BY guest_ref ORDER BY changed_at)
)
SELECT guest_ref, row_number() OVER in_time AS version_no, phone_number, country,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY guest_ref ORDER BY changed_at)
