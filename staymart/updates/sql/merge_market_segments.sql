WITH {{dimensions}},
{{discounts}},
earlier AS (SELECT *, lower(strip_accents(ms_name)) AS segment_key FROM stored_segments),
merged AS (
    SELECT ms_id, ms_id AS stored_id, ms_name, segment_key, ms_discount AS old_discount FROM earlier
    UNION ALL
    SELECT (SELECT coalesce(max(ms_id), 0) FROM earlier) + row_number() OVER (ORDER BY first_row),
           NULL, ms_name, segment_key, NULL
    FROM segments ANTI JOIN earlier USING (segment_key)
)
SELECT ms_id, stored_id, ms_name, coalesce(discount, 0.00) AS ms_discount,
       CASE WHEN stored_id IS NULL THEN 'inserted' WHEN old_discount = ms_discount THEN 'kept' ELSE 'updated' END
           AS action
FROM merged LEFT JOIN discounts USING (segment_key)
