WITH days AS ({{client_days}}),
pairs AS (
    SELECT client_id, d.order_date AS d, (d.order_date - INTERVAL 1 YEAR)::DATE AS p,
           o.order_date AS day, o.revenue AS r
    FROM days d JOIN days o USING (client_id)
)
SELECT client_id, d AS order_date,
       sum(if(day BETWEEN date_trunc('month', d) AND d, r, 0))::DECIMAL(28, 4) AS mtd,
       sum(if(day BETWEEN date_trunc('quarter', d) AND d, r, 0))::DECIMAL(28, 4) AS qtd,
       sum(if(day BETWEEN date_trunc('year', d) AND d, r, 0))::DECIMAL(28, 4) AS ytd,
       sum(if(day BETWEEN date_trunc('month', p) AND p, r, 0))::DECIMAL(28, 4) AS mtd_py,
       sum(if(day BETWEEN date_trunc('quarter', p) AND p, r, 0))::DECIMAL(28, 4) AS qtd_py,
       sum(if(day BETWEEN date_trunc('year', p) AND p, r, 0))::DECIMAL(28, 4) AS ytd_py,
       if(ytd_py = 0, 1, (ytd - ytd_py)::DOUBLE / ytd_py::DOUBLE) AS ytd_change
FROM pairs GROUP BY client_id, d
