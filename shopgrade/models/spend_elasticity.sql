SELECT client_id, count(*) AS days, covar_pop(y, x) / var_pop(x) AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept, corr(y, x) ** 2 AS r_squared
FROM (
    SELECT client_id, ln(sum(marketing_spend)) AS x, ln(sum(new_customers)) AS y
    FROM marketing_facts WHERE order_date IS NOT NULL
    GROUP BY client_id, order_date HAVING sum(marketing_spend) > 0 AND sum(new_customers) > 0
)
GROUP BY client_id HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
