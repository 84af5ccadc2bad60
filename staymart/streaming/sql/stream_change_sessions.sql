WITH {{messages}},
spaced AS (
    SELECT *, [lower(strip_accents(name)), lower(strip_accents(email))] AS guest,
           changed_at > lag(changed_at) OVER (PARTITION BY guest ORDER BY changed_at) + INTERVAL 30 MINUTES
               AS after_pause
    FROM messages WHERE name IS NOT NULL AND email IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY guest ORDER BY changed_at) AS pauses FROM spaced
)
SELECT min(message_id) AS first_message_id, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) AS messages, count(*) FILTER (change_kind = 'cancel') AS cancellations
FROM numbered GROUP BY guest, pauses
