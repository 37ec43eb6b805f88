SELECT client_id, month_start, grouping(country, product_line, segment)::INT AS rolled_up,
       country, product_line, segment, sum(r)::DECIMAL(28, 4) AS order_revenue,
       coalesce(sum(num_orders), 0)::BIGINT AS num_orders,
       coalesce(sum(r)::DOUBLE / nullif(sum(num_orders_with_revenue), 0), 0) AS aov,
       coalesce(sum(d)::DOUBLE / nullif(sum(d) + sum(r), 0)::DOUBLE, 0) AS discount_rate
FROM (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start,
           customer_type || ' ' || target_type AS segment,
           coalesce(order_revenue, 0) AS r, coalesce(order_discount, 0) AS d
    FROM revenue_facts WHERE order_date IS NOT NULL
)
GROUP BY client_id, month_start, CUBE (country, product_line, segment)
