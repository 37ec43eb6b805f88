WITH cells AS (SELECT row_id, order_date AS raw_text FROM spend_sheet)
SELECT row_id, raw_text, day AS order_date FROM cells JOIN ({{cell_dates}}) USING (raw_text)
