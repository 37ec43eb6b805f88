WITH cells AS (SELECT unnest([weight, weight_rank]) AS raw_text FROM config_weights),
numbers AS (SELECT * FROM ({{cell_numbers}}) WHERE abs(number) < 1e9)
SELECT weight_id, url, tab, column_name, date_field, segment,
       w.number AS weight, trunc(r.number)::INT AS weight_rank,
       CASE
           WHEN w.number IS NULL THEN 'bad_weight'
           WHEN r.number IS NULL THEN 'bad_rank'
           WHEN count(*) OVER (
               PARTITION BY url, tab,
                   if(tab IN ('date_fields_rankings', 'data_partitions_rankings'), '', column_name),
                   if(tab IN ('variable_rankings', 'data_partitions_rankings'), '', date_field),
                   if(tab = 'data_partitions_rankings', segment, '')
           ) > 1 THEN 'repeated_key'
       END AS problem
FROM config_weights c
LEFT JOIN numbers w ON w.raw_text = c.weight
LEFT JOIN numbers r ON r.raw_text = c.weight_rank
