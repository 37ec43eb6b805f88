WITH weekly AS (
    SELECT client_id, date_trunc('week', order_date)::DATE AS week, marketing_channel,
           greatest(coalesce(sum(marketing_spend), 0), 0) AS amount
    FROM channel_spend WHERE order_date IS NOT NULL AND marketing_channel IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(adstock / nullif(sum(adstock) OVER (PARTITION BY client_id, week_start), 0), 0)
           AS share
FROM (
    SELECT client_id, week_start, marketing_channel,
           sum(if(week = week_start, amount, 0))::DECIMAL(28, 4) AS spend,
           sum(amount::DOUBLE * pow(0.5, (week_start - week) / 7)) AS adstock
    FROM (SELECT DISTINCT client_id, week AS week_start FROM weekly) JOIN weekly USING (client_id)
    WHERE week <= week_start GROUP BY ALL
)
