records AS (
    -- Every archived line with its fields f, which are null if its quoting is malformed.
    SELECT
        *,
        ',' || regexp_replace(line, '\r$', '') AS body,
        CASE WHEN regexp_full_match(body, '(,("([^"]|"")*"|[^",]*))+') THEN
            list_transform(regexp_extract_all(body, ',("(?:[^"]|"")*"|[^",]*)', 1), lambda raw:
                nullif(nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '\N'), 'NULL'))
        END AS f
    FROM (
        SELECT 'bookings' AS source, file_name, line_no, line_id, line FROM booking_csv_lines
        UNION ALL
        SELECT 'countries', 'countries.csv', line_no, line_no, line FROM country_csv_lines
    )
),
booking_lines AS (
    SELECT source, file_name, line_no, line_id, f, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN len(f) IS DISTINCT FROM 36 THEN 'malformed'
        WHEN list_bool_and(list_transform(f, lambda text, place: CASE
            WHEN text IS NULL THEN true
            WHEN place = 28 THEN
                regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)') AND TRY_CAST(text AS DECIMAL(10, 2)) IS NOT NULL
            WHEN place = 17 THEN regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS TINYINT) IS NOT NULL
            WHEN list_contains([2, 3, 4, 6, 7, 8, 9, 10, 18, 19, 22, 26, 29, 30], place) THEN
                regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS INT) IS NOT NULL
            ELSE length(text) <= 255
        END)) THEN 'loaded'
        ELSE 'unfit'
    END AS outcome
    FROM records WHERE source = 'bookings'
),
country_lines AS (
    SELECT source, file_name, line_no, line_id, f, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN line_no > min(line_no) OVER (PARTITION BY fault, lower(strip_accents(f[3]))) THEN 'duplicate'
        ELSE 'loaded'
    END AS outcome
    FROM (
        SELECT *, CASE
            WHEN line_no = 1 THEN 'header'
            WHEN len(f) IS DISTINCT FROM 4 THEN 'malformed'
            WHEN length(f[3]) IS DISTINCT FROM 3 OR length(f[1]) > 90 THEN 'unfit'
        END AS fault
        FROM records WHERE source = 'countries'
    )
)
