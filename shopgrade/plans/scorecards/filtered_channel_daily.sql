WITH {{filtered_scorecards}}
SELECT request_id, s.client_id, order_date, marketing_channel,
       sum(marketing_spend)::DECIMAL(28, 4) AS marketing_spend
FROM runs s JOIN channel_spend f ON {{fact_in_slice}}
WHERE tree_name = 'marketing'
GROUP BY ALL
