WITH clients AS (SELECT client_id FROM revenue_facts UNION SELECT client_id FROM marketing_facts),
absent AS (
    SELECT client_id, list(measure ORDER BY measure) AS absent_measures
    FROM (
        SELECT client_id, {{revenue_sums}}
        FROM clients LEFT JOIN revenue_facts USING (client_id) GROUP BY ALL
    ) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE client_id)))
    WHERE coalesce(amount, 0) = 0
    GROUP BY ALL
),
sales AS (
    SELECT client_id, list_sort(list_distinct(list(customer_type || ' ' || target_type)))
           AS segments,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM revenue_facts GROUP BY ALL
),
advertising AS (
    SELECT client_id, sum(new_customers_subscribers) AS subscribers, sum(marketing_spend) AS spend
    FROM marketing_facts GROUP BY ALL
)
SELECT client_id, coalesce(segments, []) AS segments,
       coalesce(absent_measures, []) AS absent_measures,
       coalesce(subscribers, 0) != 0 AS has_subscribers, coalesce(spend, 0) != 0 AS has_spend,
       first_date, last_date
FROM clients
LEFT JOIN absent USING (client_id)
LEFT JOIN sales USING (client_id)
LEFT JOIN advertising USING (client_id)
