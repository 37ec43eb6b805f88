WITH {{filtered_scorecards}}
SELECT request_id, client_id, as_of, {{no_data_message}} AS response_text
FROM runs JOIN marketing_lifetime USING (slice_id) WHERE NOT has_data
