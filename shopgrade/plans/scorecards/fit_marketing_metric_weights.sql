WITH {{client_scorecards}}
SELECT client_id, variable, weight, weight_rank FROM marketing_weights JOIN slices USING (slice_id)
