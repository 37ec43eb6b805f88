WITH {{requested_scorecards}}
SELECT client_id, as_of, variable, date_field, partition, currentvalue, comparison_value, change
FROM period_metrics JOIN runs USING (run_id) WHERE tree_name = 'revenue'
