WITH {{csv_lines}}
SELECT file_name, count(*) FILTER (outcome = 'loaded') AS loaded, count(*) FILTER (outcome <> 'loaded') AS rejected,
       coalesce(sum(if(outcome = 'loaded', f[28], NULL)::DECIMAL(10, 2)), 0) AS adr_total
FROM booking_lines WHERE outcome <> 'header' GROUP BY 1
