WITH {{routing_tables}},
asked AS (
    SELECT tree_name, client_id, as_of, w.url, is_live
    FROM requested JOIN workbooks w USING (tree_name) WHERE problem IS NULL
),
{{scorecard_tables}}
SELECT tree_name, client_id, as_of, t.url, l.score AS live_score, t.score AS trial_score,
       if(abs(t.score - l.score) <= 1e-9, 0, t.score - l.score) AS delta
FROM scores t JOIN scores l USING (tree_name, client_id, as_of)
WHERE l.is_live AND NOT t.is_live
