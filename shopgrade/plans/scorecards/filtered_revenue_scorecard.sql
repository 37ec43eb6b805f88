WITH {{filtered_scorecards}}
SELECT request_id, client_id, as_of, variable, date_field, partition,
       currentvalue, comparison_value, change, grade, weight, math_eval
FROM detail WHERE tree_name = 'revenue'
