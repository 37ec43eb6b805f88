WITH cells AS (SELECT input_date AS raw_text FROM run_requests),
dates AS (SELECT day AS as_of FROM ({{cell_dates}}))
SELECT * FROM ({{calendar_windows}})
