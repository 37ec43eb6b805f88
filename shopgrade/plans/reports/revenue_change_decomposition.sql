WITH sales AS (
    SELECT client_id, date_trunc('month', order_date)::DATE AS month, product_line,
           coalesce(order_revenue, 0) AS amount, coalesce(num_orders_with_revenue, 0) AS orders
    FROM revenue_facts WHERE order_date IS NOT NULL
),
months AS (
    SELECT client_id, month AS month_start FROM sales
    INTERSECT
    SELECT client_id, (month + INTERVAL 1 YEAR)::DATE FROM sales
),
lines AS (
    SELECT client_id, month_start,
           sum(if(month = month_start, amount, 0)) AS r1,
           sum(if(month < month_start, amount, 0)) AS r0,
           sum(if(month = month_start, orders, 0)) AS n1,
           sum(if(month < month_start, orders, 0)) AS n0,
           n1 > 0 AND n0 > 0 AS continues,
           if(continues, (n1 - n0) * r0::DOUBLE / n0, 0) AS volume,
           if(continues, r1::DOUBLE - n1 * r0::DOUBLE / n0, 0) AS value
    FROM months JOIN sales USING (client_id)
    WHERE month IN (month_start, month_start - INTERVAL 1 YEAR)
    GROUP BY client_id, month_start, product_line
)
SELECT client_id, month_start, sum(r1)::DECIMAL(28, 4) AS revenue,
       sum(r0)::DECIMAL(28, 4) AS revenue_py,
       if(abs(sum(volume)) <= 1e-6, 0, sum(volume)) AS volume_effect,
       if(abs(sum(value)) <= 1e-6, 0, sum(value)) AS value_effect,
       sum(if(continues, 0, r1 - r0))::DECIMAL(28, 4) AS range_effect
FROM lines GROUP BY ALL
