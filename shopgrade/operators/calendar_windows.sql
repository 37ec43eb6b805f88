-- The 23 windows of each as_of in the table `dates`.
WITH anchors AS (
    SELECT DISTINCT as_of, as_of::TIMESTAMP AS d, date_trunc('month', d) AS m,
           date_trunc('quarter', d) AS q, date_trunc('year', d) AS y,
           date_trunc('week', d) - INTERVAL 1 DAY AS s
    FROM dates WHERE as_of IS NOT NULL
),
current_ranges AS (
    SELECT *, unnest([
        {'name': 'DoD', 'low': d, 'high': d, 'suffixes': ['PD', 'PY', 'P2Y']},
        ('MTD', m, d, ['PM', 'PY', 'P2Y']),
        ('MoM', m - INTERVAL 1 MONTH, m - INTERVAL 1 DAY, ['PM', 'PY', 'P2Y']),
        ('QTD', q, d, ['PQ', 'PY', 'P2Y']),
        ('YTD', y, d, ['PY', 'P2Y']),
        ('WoW', s - INTERVAL 6 DAY, s, ['PW', 'PY', 'P2Y']),
        ('L3D', d - INTERVAL 4 DAY, d - INTERVAL 1 DAY, ['P3D', 'PY']),
        ('recent_trend', m - INTERVAL 1 MONTH, m, ['']),
        ('6M-to-2M', m - INTERVAL 5 MONTH, m - INTERVAL 2 MONTH, ['PY', 'P2Y']),
        ('TTM-min2', m - INTERVAL 13 MONTH, m - INTERVAL 5 MONTH, ['PY'])
    ], max_depth := 2)
    FROM anchors
),
shifted AS (
    SELECT *, trim(name || ' ' || suffix) AS date_field,
           CASE suffix
               WHEN 'PD' THEN INTERVAL 1 DAY
               WHEN 'P3D' THEN INTERVAL 3 DAY
               WHEN 'PW' THEN INTERVAL 7 DAY
               WHEN 'PM' THEN INTERVAL 1 MONTH
               WHEN 'PQ' THEN INTERVAL 3 MONTH
               WHEN 'P2Y' THEN INTERVAL 2 YEAR
               ELSE INTERVAL 1 YEAR
           END AS back
    FROM (SELECT *, unnest(suffixes) AS suffix FROM current_ranges)
)
SELECT as_of, date_field, low::DATE AS start_date, high::DATE AS end_date,
       (low - back)::DATE AS start_date_comparison,
       CASE date_field
           WHEN 'MoM PM' THEN start_date - 1
           WHEN 'L3D P3D' THEN start_date - 1
           WHEN 'QTD PQ' THEN least(
               start_date_comparison + (day(as_of) - 1)::INT, last_day(start_date_comparison))
           ELSE (high - back)::DATE
       END AS end_date_comparison
FROM shifted
