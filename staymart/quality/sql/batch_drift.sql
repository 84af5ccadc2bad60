WITH {{csv_lines}},
batch AS (
    SELECT f[15] AS market_segment, f[16] AS distribution_channel, f[13] AS meal, f[27] AS customer_type,
           f[1] AS hotel, f[25] AS company, f[24] AS agent, f[14] AS country, f[23] AS deposit_type,
           f[31] AS reservation_status, f[20] AS reserved_room_type, true AS is_new
    FROM booking_lines WHERE outcome = 'loaded'
),
sides AS (
    FROM batch
    UNION ALL
    SELECT market_segment, distribution_channel, meal, customer_type, hotel, company, agent, country, deposit_type,
           reservation_status, reserved_room_type, false
    FROM staging_reservations
),
counts AS (
    SELECT column_name, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY column_name, lower(strip_accents(value))
),
shares AS (
    SELECT *, old_rows / nullif(sum(old_rows) OVER (PARTITION BY column_name), 0) AS old_share,
           new_rows / nullif(sum(new_rows) OVER (PARTITION BY column_name), 0) AS new_share
    FROM counts
)
SELECT column_name, count(*) FILTER (old_rows = 0) AS new_values,
       sum(if(old_rows = 0, new_rows, 0))::BIGINT AS new_value_rows, sum(abs(old_share - new_share)) / 2 AS distance
FROM shares GROUP BY 1
