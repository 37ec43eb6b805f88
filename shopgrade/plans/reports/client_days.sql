SELECT client_id, order_date, coalesce(sum(order_revenue), 0)::DECIMAL(28, 4) AS revenue
FROM revenue_facts WHERE order_date IS NOT NULL GROUP BY ALL
