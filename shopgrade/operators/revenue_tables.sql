-- Common tables of the revenue scorecard.
revenue_of_slice AS (
    SELECT slice_id, f.*, customer_type || ' ' || target_type AS segment
    FROM slices s JOIN revenue_facts f ON {{fact_in_slice}}
    WHERE tree_name = 'revenue'
),
revenue_cells AS (
    SELECT slice_id, order_date, partition, measure, coalesce(sum(amount), 0) AS amount
    FROM (SELECT *, unnest(['all', segment]) AS partition FROM revenue_of_slice)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        order_revenue, costs_of_goods, total_costs, order_outbound_cost, order_discount,
        order_refund, order_total_shipping_costs, order_shipping_price, order_refund_shipping_costs,
        item_quantity, item_quantity_with_revenue, num_orders, num_orders_with_revenue))
    WHERE partition IS NOT NULL
    GROUP BY ALL
),
-- The sign with which each measure enters a ratio's numerator and denominator.
revenue_ratios(variable, measure, above, below) AS (VALUES
    ('aov', 'order_revenue', 1, 0),
    ('aov', 'num_orders_with_revenue', 0, 1),
    ('average_items_per_order', 'item_quantity_with_revenue', 1, 0),
    ('average_items_per_order', 'num_orders_with_revenue', 0, 1),
    ('discount_rate', 'order_discount', 1, 1),
    ('discount_rate', 'order_revenue', 0, 1),
    ('no_charge_ratio', 'item_quantity', 1, 1),
    ('no_charge_ratio', 'item_quantity_with_revenue', -1, 0)
),
revenue_sums AS (
    SELECT run_id, date_field, is_current, partition, measure, sum(amount) AS amount
    FROM run_days JOIN revenue_cells USING (slice_id, order_date)
    GROUP BY ALL
),
revenue_values AS (
    SELECT run_id, date_field, is_current, partition, measure AS variable, amount::DOUBLE AS value
    FROM revenue_sums
    UNION ALL
    SELECT run_id, date_field, is_current, partition, variable,
           sum(amount * above)::DOUBLE / nullif(sum(amount * below), 0)::DOUBLE
    FROM revenue_sums JOIN revenue_ratios USING (measure)
    GROUP BY ALL
),
segment_weights AS (
    SELECT slice_id, segment,
           if(count(*) OVER own = configured, weight,
              coalesce(weight / nullif(sum(weight) OVER own, 0), 0)) AS weight,
           if(count(*) OVER own = configured, weight_rank,
              row_number() OVER (own ORDER BY weight_rank, segment))::INT AS weight_rank
    FROM (
        SELECT *, count(*) OVER (PARTITION BY slice_id) AS configured
        FROM slices JOIN weights USING (url) WHERE tab = 'data_partitions_rankings'
    ) SEMI JOIN revenue_of_slice USING (slice_id, segment)
    WINDOW own AS (PARTITION BY slice_id)
),
revenue_weights AS (
    SELECT slice_id, variable,
           if(count(*) OVER own = configured, weight,
              coalesce(weight / nullif(sum(weight) OVER own, 0), 0)) AS weight,
           if(count(*) OVER own = configured, weight_rank,
              row_number() OVER (own ORDER BY weight_rank, variable))::INT AS weight_rank
    FROM slice_metrics LEFT JOIN (
        SELECT slice_id, measure AS variable, sum(amount) AS lifetime
        FROM revenue_cells WHERE partition = 'all' GROUP BY ALL
    ) USING (slice_id, variable)
    WHERE tree_name = 'revenue'
      AND (lifetime != 0 OR variable IN (SELECT variable FROM revenue_ratios))
    WINDOW own AS (PARTITION BY slice_id)
)
