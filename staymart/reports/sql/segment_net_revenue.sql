WITH {{stays}},
yearly AS (
    SELECT ms_id, year(arrival_date)::INT AS arrival_year, count(*) AS stays, sum(earned) AS gross_revenue
    FROM stays GROUP BY ALL
)
SELECT ms_id, ms_name, arrival_year, stays, gross_revenue,
       (gross_revenue * (1 - coalesce(ms_discount, 0)))::DECIMAL(38, 4) AS net_revenue,
       gross_revenue::DOUBLE / nullif(sum(gross_revenue) OVER (PARTITION BY arrival_year), 0) AS year_share
FROM yearly LEFT JOIN stored_segments USING (ms_id)
