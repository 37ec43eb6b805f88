WITH days AS ({{marketing_daily_with_traffic}})
SELECT client_id, last_day AS order_date, span_days, count(*)::INT AS days_present,
       sum(marketing_spend)::DECIMAL(28, 4) AS marketing_spend,
       coalesce(sum(order_revenue)::DOUBLE / nullif(sum(marketing_spend), 0), 0) AS mer,
       coalesce(sum(new_customers_revenue)::DOUBLE / nullif(sum(marketing_spend), 0), 0) AS roas,
       coalesce(sum(marketing_spend)::DOUBLE / nullif(sum(new_customers), 0), 0) AS cpa,
       coalesce(sum(total_purchasers)::DOUBLE / nullif(sum(visits), 0), 0) AS cvr
FROM (SELECT client_id, order_date AS last_day, unnest([7, 28]) AS span_days FROM days)
JOIN days USING (client_id)
WHERE last_day - days.order_date BETWEEN 0 AND span_days - 1
GROUP BY ALL
