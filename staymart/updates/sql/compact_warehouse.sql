SELECT
    reservation_id, customer_id, ms_id, dc_id, agent_id, deposit_type, reservation_status, reservation_status_date,
    guest_babies, guest_children, guest_adults, arrival_date, booking_date, is_cancelled, days_waiting_list,
    booking_changes, req_car_parking, special_req, adr, company_id, meal_id, ct_id, departure_date, assigned_room_id,
    reserved_room_id, year(arrival_date)::INT AS arrival_year
FROM stored_reservations
