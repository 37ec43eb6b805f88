SELECT client_id, order_date, partition,
       coalesce(sum(order_revenue), 0)::DECIMAL(28, 4) AS order_revenue,
       coalesce(sum(num_orders), 0)::BIGINT AS num_orders,
       coalesce(sum(order_revenue)::DOUBLE / nullif(sum(num_orders_with_revenue), 0), 0) AS aov
FROM (
    SELECT *, unnest(['all', customer_type || ' ' || target_type]) AS partition
    FROM (SELECT DISTINCT * FROM revenue_facts)
)
WHERE order_date IS NOT NULL AND partition IS NOT NULL
GROUP BY ALL
