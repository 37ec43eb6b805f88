SELECT client_id, cohort_date, client_type_lifetime,
       coalesce(sum(first_orders), 0)::BIGINT AS cohort_size,
       spent::DECIMAL(28, 4) AS marketing_spend,
       coalesce(spent::DOUBLE / nullif(cohort_size, 0), 0) AS cost_per_customer,
       (min(row_age) FILTER (earned >= spent))::INT AS payback_age,
       (min(row_age) FILTER (earned >= 3 * spent))::INT AS triple_age
FROM (
    SELECT *, sum(marketing_spend) OVER own AS spent, sum(revenue)
           OVER (own ORDER BY row_age) AS earned
    FROM ({{aged_cohort_rows}})
    WINDOW own AS (PARTITION BY client_id, cohort_date, client_type_lifetime)
)
WHERE spent > 0
GROUP BY client_id, cohort_date, client_type_lifetime, spent
