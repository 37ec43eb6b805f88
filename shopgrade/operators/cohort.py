"""Cohort scorecard (recently acquired vs. earlier customers) and recent-cohort matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import total
from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import nested_literal, aliased_columns, record
from shopgrade.operators.calendar import with_ranges
from shopgrade.operators.grading import with_grade
from shopgrade.operators.metrics import (
    COHORT_METRICS,
    COHORT_SUMS,
    compare_metrics,
    side_column,
    get_required_sums,
)
from shopgrade.operators.postings import Counters, sum_counters, encode_measures
from shopgrade.operators.tabs import BAND_TAB
from shopgrade.operators.workbooks import Workbook

DETAIL_COLUMNS = (
    "variable",
    "date_field",
    "currentvalue",
    "comparison_value",
    "change",
    "weight",
    "math_eval",
    "grade",
)

RECENT_COHORTS = 7

# Maps each row label of the recent-cohort matrix to its metric, in display order.
MATRIX_ROWS = {
    "Cohort size": COHORT_METRICS["cohort_size"],
    "Cohort subscribers": COHORT_METRICS["cohort_subscribers"],
    "Cohort One-off": COHORT_METRICS["cohort_one_off"],
    "Cohort Initial Revenue": COHORT_METRICS["cohort_initial_revenue"],
    "Cohort LTR": COHORT_METRICS["cohort_ltr"],
    "Cohort Total Supplemental Orders": COHORT_METRICS[
        "cohort_total_supplemental_orders"
    ],
    "Cohort LTV": COHORT_METRICS["cohort_ltv"],
}

# No calendar range is longer than a leap year.
_LONGEST_RANGE_DAYS = 366


def aggregate_cohort_spans(facts: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Sum cohort postings by client and acquisition-to-activity date span.

    A row belongs to a range only if both dates, and so its whole span, fall within the range.
    """
    eligible_facts = facts.filter(
        f"abs(datediff(activity_month, cohort_date)) < {_LONGEST_RANGE_DAYS}"
    )
    spans = eligible_facts.select(
        "client_id",
        *aliased_columns(
            span_start="least(cohort_date, activity_month)",
            span_end="greatest(cohort_date, activity_month)",
            **{name: COHORT_SUMS.get(name, name) for name in sums},
        ),
    )
    group_keys = ["client_id", "span_start", "span_end"]
    return sum_counters(encode_measures(spans, group_keys, sums), *group_keys)


def compute_metrics(spans: DataFrame, runs: DataFrame, workbook: Workbook) -> DataFrame:
    """Compute metric rows for every run and window, including those with no facts.

    Ranges are exploded by month and joined on the span's start month, so each range is only
    compared with the few spans that could fall within it.
    """
    months_expr = (
        f"explode(sequence({month_number('low')}, {month_number('high')})) AS month"
    )
    ranges = with_ranges(runs, workbook.windows).selectExpr("*", months_expr)
    candidates = spans.selectExpr(
        "client_id AS span_client",
        f"{month_number('span_start')} AS span_month",
        "* EXCEPT (client_id)",
    )
    join_condition = F.expr(
        "client_id = span_client AND month = span_month AND low <= span_start AND span_end <= high"
    )
    counters = Counters(spans)
    sums = {
        side_column(side, name): counters.ticks(
            name, total(f"if({predicate}, {{0}}, 0)")
        )
        for side, predicate in (
            ("current", "is_current"),
            ("comparison", "NOT is_current"),
        )
        for name in counters.measures
    }
    # Avoid broadcasting: spans are many times larger in memory than the cohort files on disk.
    period_totals = (
        ranges.join(candidates.hint("merge"), join_condition, "left")
        .groupBy(*runs.columns, "date_field", "window_weight")
        .agg(*aliased_columns(**sums))
    )
    return compare_metrics(period_totals, workbook.formulas, side_column)


def grade(spans: DataFrame, runs: DataFrame, workbook: Workbook) -> DataFrame:
    """Return graded scorecard rows for every run, including metrics that dropped to zero.

    Weights are applied as given, without normalization.
    """
    weights = nested_literal(
        [metric.weight for metric in workbook.metrics], "array<double>"
    )
    return (
        with_grade(compute_metrics(spans, runs, workbook), workbook, BAND_TAB, "change")
        .withColumn("metric_weights", weights)
        .selectExpr("*", "metric_weights[metric_no] * window_weight AS weight")
        .selectExpr("*", "weight * grade_points AS math_eval")
        .select(*runs.columns, *DETAIL_COLUMNS)
    )


def aggregate_lifetime_totals(facts: DataFrame) -> DataFrame:
    """Sum the inputs to the matrix metrics by client and cohort. Supports streaming DataFrames."""
    sums = {
        name: total(COHORT_SUMS[name])
        for name in get_required_sums(MATRIX_ROWS.values())
    }
    return facts.groupBy("client_id", "cohort_date").agg(*aliased_columns(**sums))


def recent_cohorts(facts: DataFrame) -> DataFrame:
    """Return one row per client, recent cohort and matrix metric.

    ``column_no`` 1 is the oldest cohort. A null ``cohort_date`` counts towards the
    ``RECENT_COHORTS`` limit but is excluded from the output.
    """
    window_spec = "PARTITION BY client_id ORDER BY cohort_date"
    metric_structs = ", ".join(
        record(row_no=str(row_no), metric=f"'{label}'", value=metric.value())
        for row_no, (label, metric) in enumerate(MATRIX_ROWS.items(), start=1)
    )
    return (
        aggregate_lifetime_totals(facts)
        .selectExpr(
            "*", f"row_number() OVER ({window_spec} DESC NULLS FIRST) AS recency"
        )
        .filter(f"recency <= {RECENT_COHORTS} AND cohort_date IS NOT NULL")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS column_no")
        .selectExpr(
            "client_id", "cohort_date", "column_no", f"inline(array({metric_structs}))"
        )
    )


def build_matrix_rows(cohort_metrics: DataFrame) -> DataFrame:
    """Build one labelled matrix row per client and metric, with values in the ``cohorts`` map.

    Cohorts differ by client, so the yyyy-MM-dd column labels are stored as map keys, oldest first.
    """
    map_entries = "sort_array(collect_list(struct(string(cohort_date), value)))"
    return (
        cohort_metrics.groupBy("client_id", "row_no", "metric")
        .agg(*aliased_columns(cohorts=f"map_from_entries({map_entries})"))
        .sortWithinPartitions("client_id", "row_no")
    )


def pivot_matrix(cohort_metrics: DataFrame) -> DataFrame:
    """Pivot the matrix to one column per cohort, oldest first, for displaying a single client."""
    return (
        cohort_metrics.selectExpr("*", "string(cohort_date) AS label")
        .groupBy("client_id", "row_no", "metric")
        .pivot("label")
        .sum("value")
        .orderBy("client_id", "row_no")
        .drop("row_no")
    )
