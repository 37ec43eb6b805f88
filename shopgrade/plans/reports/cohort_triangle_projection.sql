WITH RECURSIVE curves AS ({{cohort_value_curves}}),
factors AS (
    SELECT client_id, c.age,
           if(sum(b.cumulative_revenue) > 0,
              sum(c.cumulative_revenue)::DOUBLE / sum(b.cumulative_revenue)::DOUBLE, 1) AS factor
    FROM curves c JOIN curves b USING (client_id, cohort_date) WHERE b.age = c.age - 1
    GROUP BY ALL
),
grown AS (
    SELECT client_id, cohort_date, cohort_size, age, true AS observed,
           cumulative_revenue::DOUBLE AS cumulative_revenue,
           age = max(age) OVER (PARTITION BY client_id, cohort_date) AS is_last
    FROM curves
    UNION ALL
    SELECT g.client_id, cohort_date, cohort_size, g.age + 1, false,
           cumulative_revenue * coalesce(factor, 1), true
    FROM grown g LEFT JOIN factors f ON f.client_id = g.client_id AND f.age = g.age + 1
    WHERE is_last AND g.age < 24
)
SELECT client_id, cohort_date, age, observed, cumulative_revenue,
       cumulative_revenue / cohort_size AS ltr
FROM grown WHERE age <= 24
