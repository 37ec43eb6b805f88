WITH cells AS (SELECT unnest([low_interval, high_interval]) AS raw_text FROM config_bands),
numbers AS ({{cell_numbers}}),
typed AS (
    SELECT band_id, url, tab, column_name, l.number AS low_interval, h.number AS high_interval,
           grade
    FROM config_bands c
    JOIN numbers l ON l.raw_text = c.low_interval
    JOIN numbers h ON h.raw_text = c.high_interval
)
SELECT b.band_id, url, tab, column_name, b.low_interval, b.high_interval,
       min(o.low_interval) FILTER (o.low_interval > b.low_interval) AS next_low, b.grade,
       CASE
           WHEN b.low_interval IS NULL THEN 'bad_low'
           WHEN b.high_interval IS NULL THEN 'bad_high'
           WHEN count(*) FILTER (o.low_interval = b.low_interval) > 1 THEN 'repeated_bound'
       END AS problem
FROM typed b JOIN typed o USING (url, tab, column_name)
GROUP BY b.band_id, url, tab, column_name, b.low_interval, b.high_interval, b.grade
