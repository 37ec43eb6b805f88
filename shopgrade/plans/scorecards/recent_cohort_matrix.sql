WITH recent AS (
    SELECT * FROM ({{stream_cohort_summary}})
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY cohort_date DESC)
        <= if(client_id IN (SELECT client_id FROM cohort_monthly WHERE cohort_date IS NULL), 6, 7)
)
SELECT client_id, cohort_date,
       unnest(['Cohort size', 'Cohort subscribers', 'Cohort One-off', 'Cohort Initial Revenue',
               'Cohort LTR', 'Cohort Total Supplemental Orders', 'Cohort LTV']) AS metric,
       (row_number() OVER (PARTITION BY client_id ORDER BY cohort_date))::INT AS column_no,
       unnest([cohort_size, subscribers, one_off, initial_revenue, ltr, supplemental_orders, ltv])
           AS value
FROM recent
