SELECT first_src_row, last_src_row, copies
FROM (
    SELECT * EXCLUDE (src_row), min(src_row) AS first_src_row, max(src_row) AS last_src_row, count(*) AS copies
    FROM staging_reservations GROUP BY ALL
)
WHERE copies > 1
