WITH arrivals AS (
    SELECT customer_id, arrival_date,
           date_trunc('month', min(arrival_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM stored_reservations WHERE NOT is_cancelled AND customer_id IS NOT NULL AND arrival_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM arrivals GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, arrival_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM arrivals JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
