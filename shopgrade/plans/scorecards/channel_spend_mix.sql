WITH {{requested_scorecards}}
SELECT client_id, as_of, variable, date_field, currentvalue, comparison_value, change
FROM spend_mix JOIN runs USING (run_id)
