-- Common tables that score every row of `asked`: a tree_name, client_id, as_of and url, and
-- optionally filters, a loaded_until time and whether the spend_mix is wanted.
runs AS MATERIALIZED (
    SELECT * REPLACE (
               coalesce(loaded_until, 'infinity') AS loaded_until,
               coalesce(spend_mix, true) AS spend_mix),
           row_number() OVER () AS run_id,
           dense_rank() OVER (ORDER BY tree_name, client_id, url, filters, loaded_until) AS slice_id
    FROM (
        SELECT * FROM asked
        UNION ALL BY NAME
        SELECT filters, requested_at AS loaded_until, true AS spend_mix FROM run_requests
        WHERE false
    )
),
slices AS (
    SELECT DISTINCT slice_id, tree_name, client_id, url, filters, loaded_until, spend_mix FROM runs
),
slice_metrics AS (
    SELECT slice_id, tree_name, column_name AS variable, weight, weight_rank,
           count(*) OVER (PARTITION BY slice_id) AS configured
    FROM slices JOIN weights USING (url) WHERE tab = 'variable_rankings'
),
run_windows AS (
    WITH dates AS (SELECT as_of FROM runs)
    SELECT runs.*, c.* EXCLUDE (as_of), w.weight AS window_weight
    FROM runs JOIN ({{calendar_windows}}) c USING (as_of) JOIN weights w USING (url, date_field)
    WHERE tab = 'date_fields_rankings'
),
run_ranges AS (
    SELECT *, unnest([true, false]) AS is_current,
           unnest([start_date, start_date_comparison]) AS low,
           unnest([end_date, end_date_comparison]) AS high
    FROM run_windows
),
run_days AS NOT MATERIALIZED (
    SELECT run_id, slice_id, date_field, is_current,
           low + unnest(generate_series(0, high - low))::INT AS order_date
    FROM run_ranges
),
{{revenue_tables}},
{{marketing_tables}},
{{cohort_tables}},
period_metrics AS (
    SELECT run_id, variable, date_field, partition, {{both_values}}
    FROM (
        SELECT * FROM revenue_values
        UNION ALL SELECT * FROM marketing_values
        UNION ALL SELECT * FROM cohort_values
        UNION ALL
        SELECT run_id, date_field, true, 'all', variable, NULL
        FROM run_windows JOIN slice_metrics USING (slice_id, tree_name)
        WHERE tree_name != 'marketing'
    ) JOIN runs USING (run_id) JOIN slice_metrics USING (slice_id, variable)
    GROUP BY run_id, variable, date_field, partition
),
scale AS (
    SELECT unnest(['A+', 'A', 'A-', 'B+', 'B', 'B-', 'C+', 'C', 'C-', 'D+', 'D', 'D-', 'F'])
           AS grade,
           unnest([100, 95, 90, 87.5, 85, 80, 77.5, 75, 70, 68.5, 65, 62, 50]) AS worth
),
ladders AS (
    SELECT url, tab, column_name AS variable, low_interval, grade, worth
    FROM bands LEFT JOIN scale USING (grade)
),
banded AS (
    SELECT m.*, c.grade AS change_grade, a.grade AS absolute_grade,
           if(tree_name = 'marketing', 0.8 * coalesce(a.worth, 0) + 0.2 * coalesce(c.worth, 0),
              c.worth) AS points
    FROM (
        SELECT p.*, slice_id, tree_name, url,
               if(tree_name = 'marketing', 'change_variable_scoring', 'variable_scoring') AS tab
        FROM period_metrics p JOIN runs USING (run_id)
    ) m
    ASOF LEFT JOIN ladders c
        ON c.url = m.url AND c.tab = m.tab AND c.variable = m.variable
            AND m.change >= c.low_interval
    ASOF LEFT JOIN (SELECT * FROM ladders WHERE tab = 'absolute_variable_scoring') a
        ON a.url = m.url AND a.variable = m.variable AND m.currentvalue >= a.low_interval
),
lettered AS (
    SELECT b.*, if(tree_name = 'marketing', coalesce(l.grade, 'NG'), change_grade) AS grade
    FROM banded b ASOF LEFT JOIN (SELECT grade, if(grade = 'F', 1, worth) AS least FROM scale) l
        ON b.points >= l.least
),
graded AS (
    SELECT g.* EXCLUDE (slice_id, tree_name, url, tab),
           CASE g.tree_name
               WHEN 'revenue'
                   THEN r.weight * window_weight * if(partition = 'all', 1, coalesce(s.weight, 0))
               WHEN 'marketing' THEN m.weight * if(t.url IS NULL, window_weight,
                   t.listed[g.date_field])
               ELSE c.weight * window_weight
           END AS weight
    FROM lettered g
    JOIN run_windows w USING (run_id, slice_id, date_field)
    JOIN slice_metrics c USING (slice_id, variable)
    LEFT JOIN revenue_weights r USING (slice_id, variable)
    LEFT JOIN marketing_weights m USING (slice_id, variable)
    LEFT JOIN segment_weights s ON s.slice_id = g.slice_id AND s.segment = g.partition
    LEFT JOIN (
        SELECT url, column_name, map_from_entries(list((date_field, weight))) AS listed
        FROM weights WHERE tab = 'long_term_weighting' AND problem IS NULL GROUP BY ALL
    ) t ON t.url = g.url AND t.column_name = g.variable
    UNION ALL BY NAME
    SELECT *, 'all' AS partition, 'NG' AS change_grade, 'NG' AS absolute_grade, 'NG' AS grade,
           0 AS weight, 0 AS points
    FROM spend_mix
),
weighted AS (
    SELECT *, weight * points AS math_eval, currentvalue = 0 AND comparison_value != 0 AS vanished
    FROM graded JOIN runs USING (run_id) LEFT JOIN marketing_lifetime USING (slice_id)
    WHERE weight IS NOT NULL AND coalesce(has_data, true)
),
detail AS (SELECT * FROM weighted WHERE NOT vanished),
metric_detail AS (SELECT * FROM detail WHERE NOT starts_with(variable, 'spend_mix_')),
scores AS (
    SELECT runs.*, coalesce(COLUMNS('^(score|.*_rows|.*_weight)$'), 0)
    FROM runs LEFT JOIN (
        SELECT run_id, sum(math_eval) AS score, count(*) AS detail_rows,
               count(*) FILTER (comparison_value = 0) AS zero_base_rows,
               sum(weight) AS total_weight,
               sum(weight) FILTER (math_eval IS NOT NULL) AS graded_weight,
               sum(weight) FILTER (grade IN ('F', 'NG')) AS failing_weight
        FROM detail GROUP BY run_id
    ) USING (run_id)
)
