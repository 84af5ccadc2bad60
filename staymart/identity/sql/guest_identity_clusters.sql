WITH RECURSIVE contacts AS (
    SELECT src_row, 'email ' || nullif(lower(strip_accents(trim(email, ' '))), '') AS contact FROM staging_reservations
    UNION ALL
    SELECT src_row, 'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') FROM staging_reservations
),
links AS (SELECT DISTINCT a.contact, b.contact AS neighbour FROM contacts a JOIN contacts b USING (src_row)),
reached(contact, from_row) AS (
    SELECT contact, min(src_row) FROM contacts GROUP BY 1
    UNION
    SELECT neighbour, from_row FROM reached JOIN links USING (contact)
),
clusters AS (
    SELECT src_row, coalesce(min(from_row), src_row) AS cluster_id
    FROM contacts LEFT JOIN (SELECT contact, min(from_row) AS from_row FROM reached GROUP BY 1) USING (contact)
    GROUP BY 1
)
SELECT src_row, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_rows FROM clusters
