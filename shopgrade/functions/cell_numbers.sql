-- The kind and number of each distinct raw_text in the table `cells`.
SELECT raw_text, kind,
       CASE kind
           WHEN 'percent' THEN rtrim(raw_text, '%')::DOUBLE / 100
           WHEN 'currency' THEN ltrim(bare, '$')::DOUBLE
           WHEN 'plain' THEN bare::DOUBLE
       END AS number
FROM (
    SELECT DISTINCT raw_text, trim(replace(raw_text, ',', ''), ' ') AS bare,
           CASE
               WHEN regexp_full_match(raw_text, '\d+(\.\d+)?%') THEN 'percent'
               WHEN regexp_full_match(raw_text, '\$[\d,]+(\.\d\d?)?')
                    AND regexp_matches(raw_text, '\d') THEN 'currency'
               WHEN regexp_full_match(bare, '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)', 'i')
                    THEN 'plain'
               ELSE 'text'
           END AS kind
    FROM cells
)
