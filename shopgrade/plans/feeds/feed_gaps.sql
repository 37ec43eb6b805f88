WITH days AS (
    SELECT DISTINCT feed, client_id, order_date, max(order_date) OVER (PARTITION BY feed) AS newest
    FROM ({{daily_feed_rows}}) WHERE order_date IS NOT NULL
),
missing AS (
    SELECT *, order_date - (row_number()
           OVER (PARTITION BY feed, client_id ORDER BY order_date))::INT
               AS stretch
    FROM (
        SELECT *, first_day + unnest(generate_series(0, newest - first_day))::INT AS order_date
        FROM (SELECT feed, client_id, newest, min(order_date) AS first_day FROM days GROUP BY ALL)
    ) ANTI JOIN days USING (feed, client_id, order_date)
)
SELECT feed, client_id, min(order_date) AS gap_start, max(order_date) AS gap_end,
       count(*)::INT AS days, bool_or(order_date = newest) AS is_open
FROM missing GROUP BY feed, client_id, stretch
