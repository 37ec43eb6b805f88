-- Aggregates that set a metric's two values side by side.
coalesce(max(value) FILTER (is_current), 0) AS currentvalue,
coalesce(max(value) FILTER (NOT is_current), 0) AS comparison_value,
if(comparison_value = 0, 1, (currentvalue - comparison_value) / comparison_value) AS change
