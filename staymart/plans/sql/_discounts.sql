-- The discount of each market segment.
discounts(segment_key, discount) AS (
    VALUES ('direct', 0.10), ('corporate', 0.15), ('online ta', 0.30), ('offline ta/to', 0.30),
           ('complementary', 1.00), ('groups', 0.10), ('aviation', 0.20)
)
