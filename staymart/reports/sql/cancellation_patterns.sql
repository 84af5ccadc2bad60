WITH items AS (
    SELECT is_cancelled, 'agent_id=' || agent_id AS a, 'ct_id=' || ct_id AS b, 'dc_id=' || dc_id AS c,
           'deposit_type=' || deposit_type AS d, 'meal_id=' || meal_id AS e, 'ms_id=' || ms_id AS f,
           'req_car_parking=' || req_car_parking AS g, 'special_req=' || special_req AS h
    FROM stored_reservations WHERE is_cancelled IS NOT NULL
),
subsets AS (
    SELECT concat_ws(',', a, b, c, d, e, f, g, h) AS pattern, list_count([a, b, c, d, e, f, g, h])::INT AS item_count,
           8 - bit_count(grouping(a, b, c, d, e, f, g, h)) AS column_count,
           count(*) AS reservations, count(*) FILTER (is_cancelled) AS cancelled
    FROM items GROUP BY CUBE (a, b, c, d, e, f, g, h)
)
SELECT pattern, item_count, reservations, cancelled,
       cancelled / reservations / (SELECT nullif(avg(is_cancelled::INT), 0) FROM items) AS lift
FROM subsets
WHERE item_count = column_count AND item_count > 0 AND 100 * reservations >= (SELECT count(*) FROM items)
