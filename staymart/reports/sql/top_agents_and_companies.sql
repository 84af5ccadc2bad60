WITH {{stays}},
partners AS (
    SELECT hotel_id, year(arrival_date)::INT AS arrival_year, partner_kind, partner_id,
           count(*) AS stays, sum(earned) AS revenue
    FROM stays UNPIVOT (partner_id FOR partner_kind IN (agent_id AS 'agent', company_id AS 'company'))
    WHERE hotel_id IS NOT NULL GROUP BY ALL
)
SELECT hotel_id, arrival_year, partner_kind,
       row_number() OVER (PARTITION BY hotel_id, arrival_year, partner_kind ORDER BY revenue DESC, partner_id)::INT
           AS place,
       partner_id, stays, revenue
FROM partners QUALIFY place <= 10
