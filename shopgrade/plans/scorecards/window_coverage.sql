WITH {{requested_scorecards}},
present AS (
    SELECT 'revenue' AS tree_name, client_id, order_date AS day FROM revenue_facts
    UNION SELECT 'marketing', client_id, order_date FROM marketing_facts
)
SELECT tree_name, client_id, as_of, date_field,
       (end_date - start_date + 1)::INT AS current_days,
       (count(*) FILTER (day BETWEEN start_date AND end_date))::INT AS current_days_present,
       (end_date_comparison - start_date_comparison + 1)::INT AS comparison_days,
       (count(*) FILTER (day BETWEEN start_date_comparison AND end_date_comparison))::INT
           AS comparison_days_present
FROM run_windows LEFT JOIN present USING (tree_name, client_id)
WHERE tree_name != 'cohort'
GROUP BY ALL
