-- Common tables of the marketing scorecard.
marketing_days AS (
    SELECT * FROM (
        SELECT slice_id, f.client_id, order_date,
               sum(COLUMNS('^(order_revenue|new_customers.*|marketing_.*)$'))
        FROM slices s JOIN marketing_facts f ON {{fact_in_slice}}
        WHERE tree_name = 'marketing'
        GROUP BY ALL
    ) LEFT JOIN (
        SELECT slice_id, order_date, sum(visits) AS visits,
               sum(total_purchasers) AS total_purchasers
        FROM slices JOIN traffic_daily USING (client_id)
        WHERE tree_name = 'marketing' AND loaded_at <= loaded_until
        GROUP BY ALL
    ) USING (slice_id, order_date)
),
marketing_lifetime AS (
    SELECT slice_id, coalesce(sum(new_customers_subscribers), 0) != 0 AS has_subscribers,
           any_value(filters) IS NULL OR coalesce(sum(marketing_spend), 0) != 0 AS has_data
    FROM slices LEFT JOIN marketing_days USING (slice_id)
    WHERE tree_name = 'marketing'
    GROUP BY slice_id
),
marketing_values AS (
    SELECT run_id, date_field, is_current, 'all' AS partition, variable, value
    FROM (
        SELECT *,
               order_revenue / nullif(marketing_spend, 0) AS mer,
               marketing_spend / nullif(new_customers, 0) AS cpa,
               marketing_spend / nullif(order_revenue, 0) AS marketing_spend_ratio,
               new_customers_revenue / nullif(marketing_spend, 0) AS roas,
               total_purchasers / nullif(visits, 0) AS cvr,
               marketing_spend / nullif(marketing_impressions, 0) AS cpm,
               marketing_spend / nullif(marketing_clicks, 0) AS cpc,
               new_customers_subscribers / nullif(new_customers, 0) AS cts
        FROM (
            SELECT run_id, date_field, is_current,
                   sum(COLUMNS('^(order_revenue|new_.*|marketing_.*|visits|total_.*)$'))::DOUBLE
            FROM run_days JOIN marketing_days USING (slice_id, order_date)
            GROUP BY ALL
        )
    ) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (run_id, date_field,
        is_current))))
),
marketing_weights AS (
    SELECT slice_id, variable,
           if(has_subscribers OR sum(weight) OVER own <= 0, weight,
              weight + weight / sum(weight) OVER own * cts_weight) AS weight,
           if(has_subscribers, weight_rank,
              row_number() OVER (own ORDER BY weight_rank, variable))::INT AS weight_rank
    FROM (
        SELECT *, sum(if(variable = 'cts', weight, 0)) OVER (PARTITION BY slice_id) AS cts_weight
        FROM slice_metrics JOIN marketing_lifetime USING (slice_id)
    )
    WHERE has_subscribers OR variable != 'cts'
    WINDOW own AS (PARTITION BY slice_id)
),
spend_shares AS (
    SELECT run_id, date_field, is_current, 'spend_mix_' || marketing_channel AS variable,
           sum(spend)::DOUBLE / nullif(
               sum(sum(spend)) OVER (PARTITION BY run_id, date_field, is_current), 0)::DOUBLE
                   AS value
    FROM run_days JOIN (
        SELECT slice_id, order_date, marketing_channel, sum(marketing_spend) AS spend
        FROM slices s JOIN channel_spend f ON {{fact_in_slice}}
        WHERE tree_name = 'marketing' AND marketing_channel IS NOT NULL AND spend_mix
        GROUP BY ALL
    ) USING (slice_id, order_date)
    GROUP BY run_id, date_field, is_current, marketing_channel
),
spend_mix AS (
    SELECT run_id, variable, date_field, {{both_values}}
    FROM spend_shares GROUP BY run_id, variable, date_field HAVING max(value) >= 0.07
)
