WITH {{requested_scorecards}}
SELECT tree_name, variable, date_field, grade, count(*) AS runs,
       count(DISTINCT client_id) AS client_count,
       count(*) FILTER (comparison_value = 0) AS zero_base_runs,
       count(*) / sum(count(*)) OVER (PARTITION BY tree_name, variable, date_field) AS share
FROM metric_detail WHERE partition = 'all'
GROUP BY tree_name, variable, date_field, grade
