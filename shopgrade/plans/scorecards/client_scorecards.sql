{{routing_tables}},
asked AS (
    SELECT *, NULL::DATE AS as_of
    FROM live JOIN (
        SELECT tree_name, client_id FROM requested
        UNION SELECT 'revenue', client_id FROM revenue_facts
        UNION SELECT 'marketing', client_id FROM marketing_facts
    ) USING (tree_name)
),
{{scorecard_tables}}
