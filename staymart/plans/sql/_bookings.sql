bookings AS (
    -- Staging with its match keys, parsed names and converted values.
    SELECT
        *,
        lower(strip_accents(name)) AS name_key,
        lower(strip_accents(email)) AS email_key,
        lower(strip_accents(hotel)) AS hotel_key,
        lower(strip_accents(market_segment)) AS segment_key,
        lower(strip_accents(distribution_channel)) AS channel_key,
        lower(strip_accents(meal)) AS meal_key,
        lower(strip_accents(customer_type)) AS type_key,
        lower(strip_accents(reserved_room_type)) AS reserved_key,
        lower(strip_accents(assigned_room_type)) AS assigned_key,
        lower(strip_accents(country)) AS country_key,
        -- The titles that may open a name, and the suffixes that may close it.
        regexp_extract(name, '(?i)^(?:(?:Mr\.?|Mrs\.?|Ms\.?|Miss|Dr\.?|Prof\.?|Sir|Madam)\s+)?([^ ]*)', 1)
            AS first_name,
        regexp_extract(name, '(?i)([^ ]*?)(?:\s+(?:Jr\.?|Sr\.?|II|III|IV|MD|PhD|DVM|DDS|Esq\.))?$', 1) AS last_name,
        lower(strip_accents(first_name)) AS first_key,
        lower(strip_accents(last_name)) AS last_key,
        CASE country_key WHEN 'cn' THEN 'CHN' WHEN 'tmp' THEN 'TLS' ELSE nullif(country, '') END AS repaired_country,
        right(regexp_replace(credit_card, '[^0-9]', '', 'g'), 4) AS card_digits,
        previous_bookings_not_canceled::BIGINT + previous_cancellations AS history,
        list_transform([agent, company, children, babies], lambda text:
            CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN TRY_CAST(text AS DECIMAL(38, 0)) END
        ) AS numerals,
        TRY_CAST(numerals[1] AS BIGINT) AS agent_id,
        TRY_CAST(numerals[2] AS BIGINT) AS company_id,
        CASE WHEN trim(children, ' ') = '' THEN 0 ELSE TRY_CAST(numerals[3] AS INT) END AS guest_children,
        TRY_CAST(numerals[4] AS INT) AS guest_babies,
        list_position(
            list_transform(range(1, 13), lambda month: lower(monthname(make_date(2000, month, 1)))),
            lower(arrival_date_month)
        ) AS month_no,
        CASE WHEN arrival_date_year BETWEEN 1 AND 9999
            THEN TRY(make_date(arrival_date_year, month_no, arrival_date_day_of_month))
        END AS arrival_date,
        CASE WHEN regexp_full_match(reservation_status_date, '\d{4}-\d\d?-\d\d?') AND reservation_status_date >= '0001'
            THEN TRY_CAST(reservation_status_date AS DATE)
        END AS status_date
    FROM staging_reservations
)
