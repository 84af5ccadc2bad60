WITH {{stays}},
known AS (FROM countries QUALIFY country_id = min(country_id) OVER (PARTITION BY lower(strip_accents(country_id))))
SELECT hotel_id, k.country_id, k.country_name, count(*) AS reservations, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (is_cancelled) AS cancelled, count(*) / sum(count(*)) OVER (PARTITION BY hotel_id) AS hotel_share
FROM placed
LEFT JOIN stored_customers c USING (customer_id)
LEFT JOIN known k ON lower(strip_accents(k.country_id)) = lower(strip_accents(c.country_id))
WHERE hotel_id IS NOT NULL GROUP BY 1, 2, 3
