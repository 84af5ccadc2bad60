WITH {{dimensions}}
SELECT ct_id, ct_code FROM customer_types
