-- Common tables of the cohort scorecard.
cohorts_in_range AS (
    SELECT run_id, date_field, is_current, customer_order_number AS n, client_type_lifetime AS kind,
           coalesce(clients_of_cohort, 0) AS c, coalesce(revenue, 0) AS r,
           coalesce(marketing_spend, 0) AS s
    FROM run_ranges JOIN cohort_monthly USING (client_id)
    WHERE tree_name = 'cohort' AND loaded_at <= loaded_until
      AND cohort_date BETWEEN low AND high AND activity_month BETWEEN low AND high
),
cohort_values AS (
    SELECT run_id, date_field, is_current, 'all' AS partition, variable, value
    FROM (
        SELECT run_id, date_field, is_current,
               sum(c)::DOUBLE AS clients_of_cohort,
               coalesce(sum(n), 0)::DOUBLE AS customer_order_number,
               sum(r)::DOUBLE AS revenue,
               sum(s)::DOUBLE AS marketing_spend,
               sum(s)::DOUBLE AS cohort_total_marketing_spend,
               sum(if(n = 1, c, 0))::DOUBLE AS cohort_size,
               sum(if(n = 1 AND kind = 'Subscriber', c, 0))::DOUBLE AS cohort_subscribers,
               sum(if(n = 1 AND kind = 'One-Off', c, 0))::DOUBLE AS cohort_one_off,
               sum(if(n = 1, r, 0))::DOUBLE AS cohort_initial_revenue,
               sum(if(n > 1, r, 0))::DOUBLE AS cohort_supplemental_revenue,
               sum(if(n > 1, c, 0))::DOUBLE AS cohort_total_supplemental_orders,
               sum(r)::DOUBLE / nullif(cohort_size, 0) AS cohort_ltr,
               (sum(r) - sum(s))::DOUBLE / nullif(cohort_size, 0) AS cohort_ltv,
               sum(r)::DOUBLE / nullif(sum(c), 0) AS cohort_total_AOV,
               cohort_supplemental_revenue / nullif(cohort_total_supplemental_orders, 0)
                   AS cohort_supp_AOV,
               sum(if(n = 2, c, 0))::DOUBLE / nullif(cohort_size, 0) AS cohort_repur_rate
        FROM cohorts_in_range GROUP BY run_id, date_field, is_current
    ) UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (run_id, date_field, is_current))))
)
