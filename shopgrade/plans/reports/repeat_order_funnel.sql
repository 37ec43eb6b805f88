WITH steps AS (
    SELECT client_id, cohort_date, customer_order_number AS n,
           coalesce(sum(clients_of_cohort), 0)::BIGINT AS customers
    FROM cohort_monthly WHERE cohort_date IS NOT NULL AND customer_order_number >= 1
    GROUP BY ALL
)
SELECT client_id, cohort_date, s.n AS customer_order_number, s.customers,
       coalesce(s.customers / nullif(sum(o.customers) FILTER (o.n = 1), 0), 0) AS reach_rate,
       if(s.n = 1, NULL, coalesce(s.customers / nullif(sum(o.customers) FILTER (o.n = s.n - 1), 0),
           0))
           AS step_rate
FROM steps s JOIN steps o USING (client_id, cohort_date)
GROUP BY client_id, cohort_date, s.n, s.customers
