WITH {{routing_tables}},
asked AS (
    SELECT *, unnest([TIMESTAMPTZ '2025-02-28 23:59:59.999999+00', NULL]) AS loaded_until
    FROM requested
),
{{scorecard_tables}}
SELECT tree_name, client_id, as_of, p.score AS previous_score, n.score,
       abs(n.score - p.score) > 1e-9 AS restated
FROM scores p JOIN scores n USING (tree_name, client_id, as_of)
WHERE p.loaded_until < n.loaded_until
