WITH facts AS (
    SELECT 'revenue_facts' AS feed, client_id, loaded_at, order_date AS due,
           order_date IS NULL AS undated, row_number() OVER (PARTITION BY f) AS copy,
           [order_revenue, costs_of_goods, total_costs, order_outbound_cost, order_discount,
            order_refund, order_total_shipping_costs, order_shipping_price,
            order_refund_shipping_costs, item_quantity, item_quantity_with_revenue, num_orders,
            num_orders_with_revenue] AS measures
    FROM revenue_facts f
    UNION ALL
    SELECT 'marketing_facts', client_id, loaded_at, order_date, order_date IS NULL,
           row_number() OVER (PARTITION BY f),
           [order_revenue, new_customers_revenue, marketing_spend, new_customers,
            new_customers_subscribers, marketing_clicks, marketing_impressions]
    FROM marketing_facts f
    UNION ALL
    SELECT 'channel_spend', client_id, loaded_at, order_date, order_date IS NULL,
           row_number() OVER (PARTITION BY f), [marketing_spend]
    FROM channel_spend f
    UNION ALL
    SELECT 'traffic_daily', client_id, loaded_at, order_date, order_date IS NULL,
           row_number() OVER (PARTITION BY f), [visits, total_purchasers]
    FROM traffic_daily f
    UNION ALL
    SELECT 'cohort_monthly', client_id, loaded_at, last_day(activity_month),
           cohort_date IS NULL OR activity_month IS NULL, row_number() OVER (PARTITION BY f),
           [clients_of_cohort, revenue, marketing_spend]
    FROM cohort_monthly f
)
SELECT feed, client_id, count(*) AS row_count, count(*) FILTER (copy > 1) AS repeated_rows,
       count(*) FILTER (undated) AS undated_rows,
       count(*) FILTER (list_count(measures) < len(measures)) AS null_measure_rows,
       count(*) FILTER (list_min(measures) < 0) AS negative_rows,
       count(*) FILTER (timezone('UTC', loaded_at)::DATE - due > 3) AS late_rows
FROM facts GROUP BY ALL
