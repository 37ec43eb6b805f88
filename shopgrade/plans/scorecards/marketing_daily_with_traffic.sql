SELECT m.*, coalesce(visits, 0)::BIGINT AS visits,
       coalesce(purchasers, 0)::BIGINT AS total_purchasers
FROM (
    SELECT client_id, order_date, coalesce(sum(COLUMNS('(revenue|spend)$')), 0)::DECIMAL(28, 4),
           coalesce(sum(COLUMNS('(customers|subscribers|clicks|impressions)$')), 0)::BIGINT
    FROM marketing_facts GROUP BY ALL
) m LEFT JOIN (
    SELECT client_id, order_date, sum(visits) AS visits, sum(total_purchasers) AS purchasers
    FROM traffic_daily GROUP BY ALL
) USING (client_id, order_date)
