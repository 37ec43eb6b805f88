WITH cells AS (
    SELECT row_id, 'marketing_spend' AS column_name, marketing_spend AS raw_text FROM spend_sheet
    UNION ALL
    SELECT row_id, 'agency_fee', agency_fee FROM spend_sheet
)
SELECT * FROM cells JOIN ({{cell_numbers}}) USING (raw_text)
