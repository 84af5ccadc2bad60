WITH {{dimensions}}
SELECT src_row, hotel_name, reserved_room_code, assigned_room_code,
       ms_name, dc_name, meal_code, ct_code, c_email, c_phone_no
FROM resolved
