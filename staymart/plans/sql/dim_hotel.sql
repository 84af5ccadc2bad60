WITH {{dimensions}}
SELECT hotel_id, hotel_name FROM hotels
