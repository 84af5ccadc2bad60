SELECT column_name, arg_min(value, src_row) AS value, count(*) AS row_count
FROM staging_reservations UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (market_segment, distribution_channel, meal, customer_type, hotel, company)
)
GROUP BY column_name, lower(strip_accents(value))
