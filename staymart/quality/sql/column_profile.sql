WITH declared AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE staging_reservations) WHERE column_name <> 'src_row'
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_reservations)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_row))))
)
SELECT
    column_name,
    count(src_row) - count(value) AS null_count,
    count(DISTINCT lower(strip_accents(value))) AS distinct_count,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(*) FILTER (lower(strip_accents(value)) = 'undefined'), NULL) AS undefined_count,
    if(is_text, max(length(value)), NULL)::INT AS max_length,
    min(if(is_text, NULL, value)::DECIMAL(12, 2)) AS min_value,
    max(if(is_text, NULL, value)::DECIMAL(12, 2)) AS max_value
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
