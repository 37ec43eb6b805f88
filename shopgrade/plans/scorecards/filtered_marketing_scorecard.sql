WITH {{filtered_scorecards}}
SELECT request_id, client_id, as_of, variable, date_field, currentvalue, comparison_value, change,
       change_grade, absolute_grade, grade, partition, weight, math_eval
FROM detail WHERE tree_name = 'marketing'
