WITH {{routing_tables}},
months AS (
    SELECT client_id, date_trunc('month', order_date)::DATE AS month_start,
           coalesce(sum(order_revenue), 0)::DOUBLE AS revenue
    FROM revenue_facts WHERE order_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT m.client_id, m.month_start, m.revenue AS currentvalue,
           coalesce(p.revenue, 0) AS comparison_value,
           if(comparison_value = 0, 1, (currentvalue - comparison_value) / comparison_value)
               AS change
    FROM months m LEFT JOIN months p
        ON p.client_id = m.client_id AND p.month_start + INTERVAL 1 YEAR = m.month_start
)
SELECT *, (
    SELECT arg_max(grade, low_interval) FROM bands JOIN live USING (url)
    WHERE tree_name = 'revenue' AND tab = 'variable_scoring' AND column_name = 'order_revenue'
      AND low_interval <= change
) AS grade
FROM compared
