SELECT client_id, order_date, marketing_spend, visits, total_purchasers,
       EXISTS (
           SELECT 1 FROM traffic_daily t WHERE t.client_id = d.client_id
                  AND t.order_date = d.order_date
       ) AS has_traffic,
       coalesce(total_purchasers / nullif(visits, 0), 0) AS cvr,
       coalesce(marketing_spend::DOUBLE / nullif(visits, 0), 0) AS cost_per_visit
FROM ({{marketing_daily_with_traffic}}) d WHERE order_date IS NOT NULL
