{{routing_tables}},
asked AS (
    SELECT request_id, tree_name, client_id, as_of, url, filters FROM routed
    WHERE status = 'accepted' AND filtered
),
{{scorecard_tables}}
