WITH {{bookings}}
SELECT DISTINCT agent_id, 'AG' || lpad(agent_id::VARCHAR, 3, '0') AS agent_code FROM bookings WHERE agent_id IS NOT NULL
