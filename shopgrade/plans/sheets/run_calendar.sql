WITH {{requested_scorecards}}
SELECT tree_name, client_id, as_of, date_field,
       start_date, end_date, start_date_comparison, end_date_comparison
FROM run_windows
