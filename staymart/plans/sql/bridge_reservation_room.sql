WITH {{dimensions}}
SELECT src_row, reservation_id, reserved_room_id AS reserved_room, assigned_room_id AS assigned_room,
       reserved_room_code AS reserved_code, assigned_room_code AS assigned_code,
       reserved_key <> assigned_key AS room_changed
FROM resolved WHERE hotel IS NOT NULL AND reserved_room_type IS NOT NULL
