{{routing_tables}},
asked AS (SELECT * FROM requested),
{{scorecard_tables}}
