WITH {{bookings}},
-- Whether each staging column is required, and its greatest length.
column_rules(column_name, required, max_length) AS (
    VALUES
        ('hotel', true, 100), ('name', true, NULL), ('customer_type', true, 50), ('reserved_room_type', true, 3),
        ('deposit_type', true, 20), ('reservation_status', true, 20), ('adults', true, NULL),
        ('is_canceled', true, NULL), ('lead_time', true, NULL), ('stays_in_weekend_nights', true, NULL),
        ('stays_in_week_nights', true, NULL), ('arrival_date_year', true, NULL), ('arrival_date_month', true, NULL),
        ('arrival_date_day_of_month', true, NULL), ('meal', false, 2), ('country', false, 3),
        ('assigned_room_type', false, 3), ('phone_number', false, 20), ('market_segment', false, 50),
        ('distribution_channel', false, 50), ('email', false, 254), ('children', false, NULL), ('babies', false, NULL),
        ('agent', false, NULL), ('company', false, NULL), ('reservation_status_date', false, NULL)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_reservations)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_row))))
),
unconverted(failing) AS (
    SELECT unnest([
        if(children IS NOT NULL AND guest_children IS NULL, 'children', NULL),
        if(babies IS NOT NULL AND guest_babies IS NULL, 'babies', NULL),
        if(trim(agent, ' ') <> '' AND agent_id IS NULL, 'agent', NULL),
        if(trim(company, ' ') <> '' AND company_id IS NULL, 'company', NULL),
        if(arrival_date_month IS NOT NULL AND month_no IS NULL, 'arrival_date_month', NULL),
        if(reservation_status_date IS NOT NULL AND status_date IS NULL, 'reservation_status_date', NULL)
    ])
    FROM bookings
)
SELECT
    column_name,
    count(src_row) FILTER (required AND value IS NULL) AS null_violations,
    count(*) FILTER (length(value) > max_length AND (column_name, lower(value)) <> ('meal', 'undefined'))
        AS length_violations,
    (SELECT count(*) FROM unconverted WHERE failing = column_rules.column_name) AS type_violations
FROM column_rules LEFT JOIN cells USING (column_name)
GROUP BY column_rules.column_name
