WITH {{requested_scorecards}}
SELECT client_id, as_of, variable, date_field, currentvalue, comparison_value, change,
       weight, math_eval, grade
FROM detail WHERE tree_name = 'cohort'
