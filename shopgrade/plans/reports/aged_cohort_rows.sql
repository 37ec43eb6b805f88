SELECT *, date_diff('month', cohort_date, activity_month) AS row_age,
       if(customer_order_number = 1, clients_of_cohort, 0) AS first_orders
FROM cohort_monthly WHERE row_age >= 0
