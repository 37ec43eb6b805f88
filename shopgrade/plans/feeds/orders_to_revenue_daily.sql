SELECT client_id, order_date, if(customer_order_number = 1, 'New', 'Returning') AS customer_type,
       target_type, coalesce(sum(COLUMNS('^order_(revenue|discount|refund)')), 0)::DECIMAL(28, 4),
       coalesce(sum(COLUMNS('^item_quantity')), 0)::BIGINT,
       count(*) AS num_orders, count(*) FILTER (order_revenue > 0) AS num_orders_with_revenue
FROM ({{numbered_orders}}) GROUP BY ALL
