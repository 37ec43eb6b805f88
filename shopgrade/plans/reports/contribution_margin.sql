WITH lines AS (
    SELECT client_id, date_trunc('month', order_date)::DATE AS month_start, product_line,
           (coalesce(sum(order_revenue), 0) + coalesce(sum(order_shipping_price), 0)
               - coalesce(sum(order_refund), 0))::DECIMAL(28, 4) AS net_revenue,
           if(count(loaded_at) = 0, 0, sum(total_costs))::DECIMAL(28, 4) AS total_costs,
           coalesce(sum(marketing_spend), 0)::DECIMAL(28, 4) AS marketing_spend
    FROM (
        SELECT * FROM revenue_facts
        UNION ALL BY NAME
        SELECT client_id, order_date, product_line, marketing_spend FROM marketing_facts
    )
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, (net_revenue - total_costs - marketing_spend)::DECIMAL(28, 4) AS margin,
       if(net_revenue = 0, margin * 0, margin::DOUBLE / net_revenue::DOUBLE) AS margin_rate
FROM lines
