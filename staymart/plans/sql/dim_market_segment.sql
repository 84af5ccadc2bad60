WITH {{dimensions}},
{{discounts}}
SELECT ms_id, ms_name, coalesce(discount, 0.00) AS ms_discount FROM segments LEFT JOIN discounts USING (segment_key)
