SELECT client_id, customer_id, cohort_date, max(ordered_at) AS last_ordered_at, count(*) AS orders,
       (coalesce(sum(order_revenue), 0) - coalesce(sum(order_refund), 0))::DECIMAL(28, 4)
           AS net_revenue,
       client_type_lifetime
FROM ({{numbered_orders}}) WHERE customer_id IS NOT NULL GROUP BY ALL
