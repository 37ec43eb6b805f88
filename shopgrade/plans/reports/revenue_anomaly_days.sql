WITH days AS ({{client_days}}),
history AS (
    SELECT d.*, h.revenue::DECIMAL(32, 6) AS earlier,
           median(earlier) OVER (PARTITION BY client_id, d.order_date) AS middle
    FROM days d JOIN days h USING (client_id)
    WHERE d.order_date - h.order_date BETWEEN 7 AND 84 AND (d.order_date - h.order_date) % 7 = 0
),
judged AS (
    SELECT client_id, order_date, revenue, middle, count(*)::INT AS history_days,
           median(abs(earlier - middle)) AS width
    FROM history GROUP BY ALL
)
SELECT client_id, order_date, revenue, history_days, middle::DOUBLE AS typical,
       width::DOUBLE AS spread, (revenue - middle)::DOUBLE / spread AS deviation
FROM judged WHERE history_days >= 6 AND width > 0 AND abs(revenue - middle) > 5 * width
