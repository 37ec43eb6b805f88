SELECT 'revenue_facts' AS feed, client_id, order_date, loaded_at FROM revenue_facts
UNION ALL SELECT 'marketing_facts', client_id, order_date, loaded_at FROM marketing_facts
UNION ALL SELECT 'channel_spend', client_id, order_date, loaded_at FROM channel_spend
UNION ALL SELECT 'traffic_daily', client_id, order_date, loaded_at FROM traffic_daily
