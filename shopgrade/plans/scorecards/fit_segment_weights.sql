WITH {{client_scorecards}}
SELECT client_id, segment, weight, weight_rank FROM segment_weights JOIN slices USING (slice_id)
