WITH history AS MATERIALIZED ({{month_end_score_backfill}}),
moves AS (
    SELECT h.*, b.score AS earlier, coalesce(b.score - h.score > 1e-9, false) AS declined,
           h.as_of = max(h.as_of) OVER (PARTITION BY h.tree_name, h.client_id) AS is_latest
    FROM history h LEFT JOIN history b
        ON b.tree_name = h.tree_name AND b.client_id = h.client_id
            AND last_day(b.as_of + 1) = h.as_of
)
SELECT tree_name, client_id, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
       count(*)::INT AS months, arg_min(earlier, as_of) AS score_before,
       arg_max(score, as_of) AS score_after, bool_or(is_latest) AS ongoing
FROM (
    SELECT *, count(*) FILTER (NOT declined) OVER (PARTITION BY tree_name, client_id ORDER BY as_of)
               AS breaks
    FROM moves
)
WHERE declined
GROUP BY tree_name, client_id, breaks HAVING count(*) >= 3
