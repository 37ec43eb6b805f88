SELECT client_id, order_date, customer_type, target_type, {{revenue_sums}},
       count(*) AS source_rows, max(loaded_at) AS last_loaded_at
FROM revenue_facts GROUP BY ALL
