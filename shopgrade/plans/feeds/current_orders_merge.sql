SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
    AND order_status IS DISTINCT FROM 'cancelled'
