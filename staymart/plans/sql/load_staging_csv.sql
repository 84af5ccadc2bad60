WITH {{csv_lines}},
placed AS (
    -- A line's position counts the data lines before it, and one header for each file so far.
    SELECT *,
           count(*) FILTER (outcome <> 'header') OVER (ORDER BY file_name, line_no, line_id)
           + dense_rank() OVER (ORDER BY file_name) AS src_row
    FROM booking_lines
)
SELECT
    src_row, file_name, f[1] AS hotel, f[2]::INT AS is_canceled, f[3]::INT AS lead_time,
    f[4]::INT AS arrival_date_year, f[5] AS arrival_date_month, f[6]::INT AS arrival_date_week_number,
    f[7]::INT AS arrival_date_day_of_month, f[8]::INT AS stays_in_weekend_nights, f[9]::INT AS stays_in_week_nights,
    f[10]::INT AS adults, f[11] AS children, f[12] AS babies, f[13] AS meal, f[14] AS country,
    f[15] AS market_segment, f[16] AS distribution_channel, f[17]::TINYINT AS is_repeated_guest,
    f[18]::INT AS previous_cancellations, f[19]::INT AS previous_bookings_not_canceled,
    f[20] AS reserved_room_type, f[21] AS assigned_room_type, f[22]::INT AS booking_changes, f[23] AS deposit_type,
    f[24] AS agent, f[25] AS company, f[26]::INT AS days_in_waiting_list, f[27] AS customer_type,
    f[28]::DECIMAL(10, 2) AS adr, f[29]::INT AS required_car_parking_spaces, f[30]::INT AS total_of_special_requests,
    f[31] AS reservation_status, f[32] AS reservation_status_date,
    f[33] AS name, f[34] AS email, f[35] AS phone_number, f[36] AS credit_card
FROM placed WHERE outcome = 'loaded'
