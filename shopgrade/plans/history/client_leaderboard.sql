WITH entrants AS MATERIALIZED (
    SELECT tree_name, as_of, client_id, score / graded_weight AS average_points
    FROM ({{month_end_score_backfill}}) WHERE graded_weight > 0
),
placed AS (
    SELECT e.*, 1 + count(*) FILTER (p.average_points - e.average_points > 1e-9) AS place,
           count(*) AS peers
    FROM entrants e JOIN entrants p USING (tree_name, as_of)
    GROUP BY ALL
)
SELECT p.*, b.place AS previous_place
FROM placed p LEFT JOIN placed b
    ON b.tree_name = p.tree_name AND b.client_id = p.client_id AND last_day(b.as_of + 1) = p.as_of
