WITH {{dimensions}}
SELECT room_id, room_code, hotel_id, hotel_name FROM rooms JOIN hotels USING (hotel_key)
