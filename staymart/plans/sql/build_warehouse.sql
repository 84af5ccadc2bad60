WITH {{csv_lines}},
staged AS (
    SELECT list_transform(f, lambda text: lower(strip_accents(text))) AS k,
           list_transform(f[24:25], lambda text: CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
               THEN TRY_CAST(TRY_CAST(text AS DECIMAL(38, 0)) AS BIGINT) END) AS ids
    FROM booking_lines WHERE outcome = 'loaded'
),
counts AS (
    SELECT
        count(*) AS staging_reservations,
        count(*) AS reservation,
        count(*) AS reservation_room,
        (SELECT count(*) FROM country_lines WHERE outcome = 'loaded') AS country,
        count(DISTINCT k[1]) AS hotel,
        count(DISTINCT k[27]) AS customer_type,
        count(DISTINCT nullif(k[15], 'undefined')) AS market_segment,
        count(DISTINCT nullif(k[16], 'undefined')) AS distribution_channel,
        count(DISTINCT nullif(k[13], 'undefined')) AS meal,
        count(DISTINCT ids[1]) AS agent,
        count(DISTINCT ids[2]) AS company,
        (
            SELECT count(DISTINCT (hotel, code)) FROM (SELECT k[1] AS hotel, unnest(k[20:21]) AS code FROM staged)
            WHERE hotel IS NOT NULL AND code IS NOT NULL
        ) AS room_type,
        count(DISTINCT k[33:34]) AS customer
    FROM staged
)
SELECT table_name, row_count FROM counts UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
