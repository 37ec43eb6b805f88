WITH subscriptions AS (
    SELECT *, ordered_at::DATE AS order_date
    FROM ({{current_orders_merge}})
    WHERE target_type = 'Subscription' AND customer_id IS NOT NULL
), months AS (
    SELECT max(ordered_at)::DATE AS newest,
           unnest(generate_series(date_trunc('month', min(ordered_at)), max(ordered_at),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM shop_orders
), standing AS (
    SELECT client_id, customer_id, month_start,
           bool_or(order_date > last_day(month_start) - 45) AS is_active,
           last(coalesce(order_revenue, 0) ORDER BY ordered_at, order_id) AS revenue
    FROM subscriptions JOIN months ON order_date <= last_day(month_start)
    WHERE last_day(month_start) <= newest
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(is_active) OVER so_far, false) AS was_active,
           count(*) FILTER (is_active) OVER so_far AS active_months
    FROM standing
    WINDOW so_far AS (PARTITION BY client_id, customer_id ORDER BY month_start)
)
SELECT client_id, month_start, count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_active AND active_months = 1) AS started,
       count(*) FILTER (is_active AND active_months > 1 AND NOT was_active) AS returned,
       count(*) FILTER (NOT is_active) AS lost,
       coalesce(lost / nullif(count(*) FILTER (was_active), 0), 0) AS churn_rate,
       coalesce(sum(revenue) FILTER (is_active), 0)::DECIMAL(28, 4) AS recurring_revenue,
       coalesce(sum(revenue) FILTER (NOT is_active), 0)::DECIMAL(28, 4) AS lost_revenue
FROM compared
WHERE is_active OR was_active
GROUP BY client_id, month_start
