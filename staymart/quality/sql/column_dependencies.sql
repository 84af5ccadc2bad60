WITH described(column_name) AS (
    VALUES ('hotel'), ('reserved_room_type'), ('market_segment'), ('distribution_channel'),
           ('agent'), ('country'), ('email')
),
cells AS (
    SELECT src_row, column_name, lower(strip_accents(value)) AS value
    FROM staging_reservations UNPIVOT (
        value FOR column_name
        IN (hotel, reserved_room_type, market_segment, distribution_channel, agent, country, email)
    )
),
combinations AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value, b.value AS other, count(*) AS n
    FROM cells a JOIN cells b USING (src_row) GROUP BY ALL
),
per_value AS (
    SELECT determinant, dependent, value, count(*) AS others, sum(n) - max(n) AS strays FROM combinations GROUP BY ALL
)
SELECT a.column_name AS determinant, b.column_name AS dependent, count(value) AS value_count,
       count(*) FILTER (others > 1) AS violating_values, coalesce(sum(strays), 0)::BIGINT AS violating_rows
FROM described a
JOIN described b ON a.column_name <> b.column_name
LEFT JOIN per_value p ON p.determinant = a.column_name AND p.dependent = b.column_name
GROUP BY 1, 2
