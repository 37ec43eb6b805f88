WITH feed AS (
    SELECT client_id, order_date, marketing_channel, coalesce(sum(marketing_spend), 0) AS spend
    FROM channel_spend WHERE order_date IS NOT NULL AND marketing_channel IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT client_id, d.order_date, marketing_channel, row_id,
           TRY_CAST(number::VARCHAR AS DECIMAL(28, 4)) AS amount
    FROM spend_sheet
    JOIN ({{parse_sheet_dates}}) d USING (row_id)
    JOIN ({{clean_numeric_text}}) n USING (row_id)
    WHERE client_id != '' AND marketing_channel != '' AND d.order_date IS NOT NULL
      AND column_name = 'marketing_spend' AND kind IN ('currency', 'plain') AND abs(number) < 1e12
    QUALIFY row_number() OVER (
        PARTITION BY client_id, d.order_date, marketing_channel ORDER BY edited_at DESC, row_id DESC
    ) = 1
)
SELECT client_id, order_date, marketing_channel,
       coalesce(amount, spend)::DECIMAL(28, 4) AS marketing_spend,
       CASE WHEN row_id IS NULL THEN 'feed' WHEN spend IS NULL THEN 'inserted' ELSE 'replaced' END
           AS origin,
       row_id
FROM feed FULL JOIN winners USING (client_id, order_date, marketing_channel)
