WITH {{requested_scorecards}}
SELECT tree_name, client_id, as_of, variable, date_field, partition, comparison_value,
       weight AS lost_weight
FROM weighted WHERE vanished
