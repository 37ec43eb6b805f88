WITH ratios AS (
    SELECT client_id, date_trunc('month', order_date)::DATE AS month_start, variable,
           sum(above)::DOUBLE / sum(below)::DOUBLE AS value
    FROM (
        SELECT *, unnest(['mer', 'roas', 'cpa', 'cpc']) AS variable,
               unnest([order_revenue, new_customers_revenue, marketing_spend, marketing_spend])
                   AS above,
               unnest([marketing_spend, marketing_spend, new_customers, marketing_clicks]) AS below
        FROM marketing_facts WHERE order_date IS NOT NULL
    )
    GROUP BY ALL HAVING sum(above) > 0 AND sum(below) > 0
)
SELECT r.*, count(*) AS peers, quantile_cont(p.value, 0.25) AS p25,
       quantile_cont(p.value, 0.5) AS p50, quantile_cont(p.value, 0.75) AS p75,
       avg((p.value < r.value)::INT) AS share_below
FROM ratios r JOIN ratios p USING (month_start, variable)
GROUP BY ALL
