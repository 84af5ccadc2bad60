WITH {{dimensions}}
SELECT dc_id, dc_name FROM channels
