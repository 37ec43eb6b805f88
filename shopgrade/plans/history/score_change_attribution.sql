WITH {{requested_scorecards}},
pairs AS (
    SELECT *, lag(as_of) OVER (PARTITION BY tree_name, client_id ORDER BY as_of) AS previous_as_of
    FROM requested QUALIFY previous_as_of IS NOT NULL
)
SELECT *, if(abs(points - previous_points) <= 1e-9, 0, points - previous_points) AS delta
FROM (
    SELECT tree_name, client_id, p.as_of, variable, previous_as_of,
           coalesce(sum(math_eval) FILTER (d.as_of = previous_as_of), 0) AS previous_points,
           coalesce(sum(math_eval) FILTER (d.as_of = p.as_of), 0) AS points
    FROM pairs p JOIN metric_detail d USING (tree_name, client_id)
    WHERE d.as_of IN (p.as_of, previous_as_of)
    GROUP BY ALL
)
