WITH shares AS (
    SELECT client_id, week, marketing_channel,
           sum(sum(marketing_spend)) OVER (PARTITION BY client_id, week) AS total,
           coalesce(sum(marketing_spend), 0)::DOUBLE / nullif(total, 0)::DOUBLE AS part
    FROM (SELECT *, date_trunc('week', order_date)::DATE AS week FROM channel_spend)
    WHERE order_date IS NOT NULL AND marketing_channel IS NOT NULL
    GROUP BY client_id, week, marketing_channel QUALIFY total > 0
),
weeks AS (
    SELECT client_id, week AS week_start FROM shares INTERSECT SELECT client_id, week + 7
    FROM shares
)
SELECT client_id, week_start, marketing_channel, sum(if(week = week_start, part, 0)) AS share,
       sum(if(week < week_start, part, 0)) AS previous_share,
       if(share > previous_share, 'entered', 'left') AS direction
FROM weeks JOIN shares USING (client_id) WHERE week IN (week_start, week_start - 7)
GROUP BY client_id, week_start, marketing_channel HAVING (share >= 0.07) != (previous_share >= 0.07)
