WITH months AS (
    SELECT client_id, date_trunc('month', day)::DATE AS month_start,
           coalesce(sum(COLUMNS(* EXCLUDE (client_id, day))), 0)
    FROM (
        SELECT client_id, order_date AS day, order_revenue, marketing_spend, new_customers
        FROM marketing_facts
        UNION ALL BY NAME
        SELECT client_id, order_date AS day, order_revenue AS sold FROM revenue_facts
        UNION ALL BY NAME
        SELECT client_id, order_date AS day, marketing_spend AS spent FROM channel_spend
        UNION ALL BY NAME
        SELECT client_id, cohort_date AS day,
               if(customer_order_number = 1, clients_of_cohort, 0) AS won
        FROM cohort_monthly
    )
    WHERE day IS NOT NULL GROUP BY ALL
)
SELECT client_id, month_start, (order_revenue - sold)::DECIMAL(28, 4) AS revenue_gap,
       (marketing_spend - spent)::DECIMAL(28, 4) AS spend_gap,
       (new_customers - won)::BIGINT AS customer_gap,
       20 * abs(revenue_gap) <= abs(order_revenue) AND 20 * abs(spend_gap) <= abs(marketing_spend)
           AND 20 * abs(customer_gap) <= abs(new_customers) AS agrees
FROM months
