WITH {{messages}},
hourly AS (
    SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, change_kind, count(*) AS messages,
           count(DISTINCT booking_ref) AS bookings, coalesce(sum(adr), 0) AS adr_total
    FROM messages GROUP BY 1, 2
)
SELECT *, sum(messages) OVER (
    PARTITION BY change_kind ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING
)::BIGINT AS messages_24h
FROM hourly
