WITH {{routing_tables}},
asked AS (
    SELECT DISTINCT tree_name, url, client_id, order_date AS as_of, false AS spend_mix
    FROM marketing_facts JOIN live ON tree_name = 'marketing' WHERE order_date IS NOT NULL
),
{{scorecard_tables}}
SELECT client_id, as_of, score, total_weight, failing_weight, detail_rows AS metric_rows FROM scores
