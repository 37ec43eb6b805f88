SELECT *, timezone('UTC', ordered_at)::DATE AS order_date,
       (row_number() OVER (shopper ORDER BY ordered_at, order_id))::INT AS customer_order_number,
       date_trunc('month', timezone('UTC', min(ordered_at) OVER shopper))::DATE AS cohort_date,
       if(bool_or(target_type = 'Subscription') OVER shopper, 'Subscriber', 'One-Off')
           AS client_type_lifetime
FROM ({{current_orders_merge}})
WINDOW shopper AS (PARTITION BY client_id, customer_id, if(customer_id IS NULL, order_id, 0))
