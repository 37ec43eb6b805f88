SELECT feed, load_date, count(*) AS row_count, count(DISTINCT client_id) AS client_count,
       count(*) FILTER (load_date - order_date > 3) AS late_rows,
       count(*) FILTER (order_date IS NULL) AS undated_rows,
       max(load_date - order_date)::INT AS max_lag_days, max(order_date) AS newest_order_date
FROM (SELECT *, timezone('UTC', loaded_at)::DATE AS load_date FROM ({{daily_feed_rows}}))
GROUP BY ALL
