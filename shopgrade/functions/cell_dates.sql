-- The date, if any, that each distinct raw_text in the table `cells` names.
SELECT raw_text, if(year(parsed) BETWEEN 1678 AND 2261, parsed::DATE, NULL) AS day
FROM (
    SELECT DISTINCT raw_text, trim(raw_text, ' ') AS bare,
           CASE
               WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d?( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                    THEN try_strptime(split_part(bare, ' ', 1), '%Y-%m-%d')
               WHEN regexp_full_match(bare, '\d{4}/\d\d?/\d\d?') THEN try_strptime(bare, '%Y/%m/%d')
               WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare, '%m/%d/%Y')
               WHEN regexp_full_match(bare, '[A-Za-z]{3} \d\d?, \d{4}')
                    THEN try_strptime(bare, '%b %d, %Y')
           END AS parsed
    FROM cells
)
