SELECT client_id, cohort_date, date_trunc('month', order_date)::DATE AS activity_month,
       customer_order_number, client_type_lifetime, count(*) AS clients_of_cohort,
       coalesce(sum(order_revenue), 0)::DECIMAL(28, 4) AS revenue
FROM ({{numbered_orders}}) GROUP BY ALL
