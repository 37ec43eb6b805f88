WITH {{requested_scorecards}},
unweighted_days AS (
    SELECT slice_id, segment, order_date, count(*) AS facts, sum(order_revenue) AS revenue
    FROM revenue_of_slice JOIN slices USING (slice_id)
    ANTI JOIN (SELECT * FROM weights WHERE tab = 'data_partitions_rankings') USING (url, segment)
    WHERE segment IS NOT NULL
    GROUP BY ALL
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, segment, order_date) = 1 AS is_first
    FROM run_days JOIN unweighted_days USING (slice_id, order_date)
)
SELECT client_id, as_of, segment, count(DISTINCT date_field) AS windows,
       (sum(facts) FILTER (is_first))::BIGINT AS fact_rows,
       coalesce(sum(revenue) FILTER (is_first), 0)::DECIMAL(28, 4) AS order_revenue
FROM hits JOIN runs USING (run_id)
GROUP BY ALL
