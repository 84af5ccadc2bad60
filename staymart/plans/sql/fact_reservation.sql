WITH {{dimensions}},
dated AS (
    SELECT *,
           TRY(arrival_date - lead_time) AS booked,
           TRY(arrival_date + (stays_in_weekend_nights + stays_in_week_nights)) AS departs
    FROM resolved
)
SELECT
    src_row, reservation_id, customer_id, ms_id, dc_id, agent_id, deposit_type, reservation_status,
    status_date AS reservation_status_date, guest_babies, guest_children, adults AS guest_adults, arrival_date,
    CASE WHEN year(booked) BETWEEN 1 AND 9999 THEN booked END AS booking_date,
    is_canceled <> 0 AS is_cancelled, days_in_waiting_list AS days_waiting_list, booking_changes,
    required_car_parking_spaces AS req_car_parking, total_of_special_requests AS special_req,
    adr, company_id, meal_id, ct_id,
    CASE WHEN year(departs) BETWEEN 1 AND 9999 THEN departs END AS departure_date,
    assigned_room_id, reserved_room_id
FROM dated
