WITH aged AS ({{aged_cohort_rows}}),
ages AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_date, newest)))::INT AS age
    FROM (SELECT client_id, cohort_date, sum(first_orders)::BIGINT AS cohort_size FROM aged
        GROUP BY ALL)
    JOIN (SELECT client_id, max(activity_month) AS newest FROM aged GROUP BY ALL) USING (client_id)
    WHERE cohort_size > 0
)
SELECT client_id, cohort_date, age, cohort_size,
       coalesce(sum(clients_of_cohort) FILTER (row_age = age), 0)::BIGINT AS orders,
       coalesce(sum(revenue) FILTER (row_age <= age), 0)::DECIMAL(28, 4) AS cumulative_revenue,
       coalesce(sum(marketing_spend) FILTER (row_age <= age), 0)::DECIMAL(28, 4)
           AS cumulative_spend,
       cumulative_revenue::DOUBLE / cohort_size AS ltr,
       (cumulative_revenue - cumulative_spend)::DOUBLE / cohort_size AS ltv
FROM ages JOIN aged USING (client_id, cohort_date)
GROUP BY client_id, cohort_date, age, cohort_size
