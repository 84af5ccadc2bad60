WITH {{bookings}}
SELECT DISTINCT company_id FROM bookings WHERE company_id IS NOT NULL
