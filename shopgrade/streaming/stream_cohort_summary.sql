SELECT client_id, cohort_date, sum(if(n = 1, c, 0))::BIGINT AS cohort_size,
       sum(if(n = 1 AND client_type_lifetime = 'Subscriber', c, 0))::BIGINT AS subscribers,
       sum(if(n = 1 AND client_type_lifetime = 'One-Off', c, 0))::BIGINT AS one_off,
       sum(if(n = 1, r, 0))::DECIMAL(28, 4) AS initial_revenue,
       sum(if(n > 1, c, 0))::BIGINT AS supplemental_orders,
       coalesce(sum(r)::DOUBLE / nullif(cohort_size, 0), 0) AS ltr,
       coalesce((sum(r) - sum(s))::DOUBLE / nullif(cohort_size, 0), 0) AS ltv
FROM (
    SELECT *, customer_order_number AS n, coalesce(clients_of_cohort, 0) AS c,
           coalesce(revenue, 0) AS r, coalesce(marketing_spend, 0) AS s
    FROM cohort_monthly WHERE cohort_date IS NOT NULL
)
GROUP BY client_id, cohort_date
