WITH {{requested_scorecards}},
losses AS MATERIALIZED (
    SELECT tree_name, client_id, as_of, variable,
           sum(100 * weight - coalesce(math_eval, 0)) AS lost_points
    FROM metric_detail GROUP BY ALL HAVING lost_points > 1e-9
)
SELECT tree_name, client_id, as_of,
       (1 + count(*) FILTER (if(abs(o.lost_points - l.lost_points) <= 1e-9,
                                o.variable < l.variable, o.lost_points > l.lost_points)))::INT
                                    AS place,
       l.variable, l.lost_points, l.lost_points / sum(o.lost_points) AS share_of_loss
FROM losses l JOIN losses o USING (tree_name, client_id, as_of)
GROUP BY tree_name, client_id, as_of, l.variable, l.lost_points HAVING place <= 3
