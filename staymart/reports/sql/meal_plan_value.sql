WITH {{stays}}
SELECT hotel_id, meal_id, meal_code, count(*) AS stays,
       sum((coalesce(guest_adults, 0)::BIGINT + coalesce(guest_children, 0)) * nights)::BIGINT AS guest_nights,
       (guest_nights * meal_cost)::DECIMAL(38, 2) AS meal_value
FROM stays LEFT JOIN stored_meals USING (meal_id)
WHERE hotel_id IS NOT NULL GROUP BY hotel_id, meal_id, meal_code, meal_cost
