WITH {{routing_tables}},
asked AS (
    SELECT * FROM live JOIN (
        SELECT 'revenue' AS tree_name, client_id, last_day(order_date) AS as_of FROM revenue_facts
        UNION SELECT 'marketing', client_id, last_day(order_date) FROM marketing_facts
        UNION SELECT 'cohort', client_id, last_day(activity_month) FROM cohort_monthly
    ) USING (tree_name)
    WHERE as_of IS NOT NULL
),
{{scorecard_tables}}
SELECT tree_name, client_id, as_of, score, graded_weight, detail_rows FROM scores
