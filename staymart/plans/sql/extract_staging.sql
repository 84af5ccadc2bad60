WITH {{csv_lines}}
SELECT source, file_name,
       count(*) FILTER (outcome <> 'header') AS data_lines,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'unfit') AS unfit,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM (FROM booking_lines UNION ALL FROM country_lines)
GROUP BY ALL
