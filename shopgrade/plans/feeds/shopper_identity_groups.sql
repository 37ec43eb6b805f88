WITH RECURSIVE standing AS ({{current_orders_merge}}),
links AS (
    SELECT a.order_id, b.order_id AS other
    FROM standing a JOIN standing b USING (client_id, customer_id)
    UNION ALL
    SELECT a.order_id, b.order_id
    FROM standing a JOIN standing b USING (client_id, contact_hash) WHERE contact_hash != ''
),
reached(order_id, origin) AS (
    SELECT order_id, order_id FROM standing
    WHERE order_id NOT IN (SELECT order_id FROM links WHERE other < order_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (order_id)
)
SELECT order_id, client_id, shopper_id, count(*) OVER shopper AS shopper_orders,
       date_trunc('month', timezone('UTC', min(ordered_at) OVER shopper))::DATE AS cohort_date
FROM standing
JOIN (SELECT order_id, min(origin) AS shopper_id FROM reached GROUP BY ALL) USING (order_id)
WINDOW shopper AS (PARTITION BY shopper_id)
