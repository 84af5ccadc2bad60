WITH {{dimensions}},
-- The cost and description of each meal plan.
plans(meal_key, price, description) AS (
    VALUES ('bb', 12.99, 'Bed and Breakfast'), ('fb', 21.99, 'Full Board'),
           ('hb', 17.99, 'Half Board'), ('sc', 35.00, 'Self Catering')
)
SELECT meal_id, meal_code, coalesce(price, 0)::DECIMAL(5, 2) AS meal_cost, coalesce(description, '') AS meal_descr
FROM meals LEFT JOIN plans USING (meal_key)
