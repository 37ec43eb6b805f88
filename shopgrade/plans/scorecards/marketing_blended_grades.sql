WITH {{requested_scorecards}}
SELECT client_id, as_of, variable, date_field, currentvalue, comparison_value, change,
       change_grade, absolute_grade, points::DOUBLE AS points, grade
FROM lettered JOIN runs USING (run_id, tree_name) WHERE tree_name = 'marketing'
