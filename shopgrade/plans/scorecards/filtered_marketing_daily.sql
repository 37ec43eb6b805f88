WITH {{filtered_scorecards}}
SELECT request_id, client_id, order_date,
       coalesce(COLUMNS('(revenue|marketing_spend)$'), 0)::DECIMAL(28, 4),
       coalesce(COLUMNS('(customers|subscribers|clicks|impressions|visits|purchasers)$'), 0)::BIGINT
FROM marketing_days JOIN runs USING (slice_id, client_id)
