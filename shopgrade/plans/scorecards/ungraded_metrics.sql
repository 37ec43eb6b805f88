WITH {{requested_scorecards}}
SELECT tree_name, variable, all_rows AS detail_rows, count(*) AS ungraded_rows,
       sum(weight) AS ungraded_weight, min(change) AS least_change, max(change) AS greatest_change
FROM (SELECT *, count(*) OVER (PARTITION BY tree_name, variable) AS all_rows FROM metric_detail)
ANTI JOIN scale USING (grade)
GROUP BY ALL
