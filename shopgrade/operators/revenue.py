"""The revenue scorecard: change in sales by metric, window and customer segment.

A *subject* is the entity being scored: a client, or a slice of one. A *run* is a subject and an
``as_of`` date; any additional run columns are passed through to the output rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgrade.operators import weights
from shopgrade.operators.grading import with_grade
from shopgrade.operators.ledger import CLIENT_KEY, PrefixSumTable
from shopgrade.operators.metrics import ScaledSumExpr, compare_metrics
from shopgrade.operators.postings import sum_counters, encode_measures
from shopgrade.operators.stacking import union_by_name
from shopgrade.operators.tabs import BAND_TAB
from shopgrade.operators.workbooks import Workbook
from shopgrade.sources.schemas import SEGMENT

# Every row contributes to the 'all' rollup, and also to its own segment if it has one.
EXPLODE_PARTITIONS_EXPR = (
    "explode(if(segment IS NULL, array('all'), array('all', segment))) AS partition"
)

DETAIL_COLUMNS = (
    "variable",
    "date_field",
    "partition",
    "currentvalue",
    "comparison_value",
    "change",
    "grade",
    "weight",
    "math_eval",
)


def encode_revenue_facts(
    facts: DataFrame, measures: Sequence[str], *keys: str
) -> DataFrame:
    """Encode revenue facts as counters keyed by client, ``segment``, day and any extra keys."""
    return encode_measures(
        facts, ["client_id", f"{SEGMENT} AS segment", "order_date", *keys], measures
    )


def aggregate_daily_totals(
    encoded_df: DataFrame, subject: Sequence[str] = CLIENT_KEY
) -> DataFrame:
    """Sum revenue counters per subject, segment and day."""
    return sum_counters(encoded_df, *subject, "segment", "order_date")


def build_revenue_prefix_sums(
    daily_df: DataFrame, runs: DataFrame, subject: Sequence[str] = CLIENT_KEY
) -> PrefixSumTable:
    """Build prefix sums per subject and ``partition`` (each segment, plus the 'all' rollup).

    A run whose subject has no facts gets an empty 'all' series.
    """
    combined_df = union_by_name(
        [daily_df, runs.select(*subject).distinct()]
    ).repartition(*subject)
    partition_totals_df = sum_counters(
        combined_df.selectExpr("*", EXPLODE_PARTITIONS_EXPR),
        *subject,
        "partition",
        "order_date",
    )
    return PrefixSumTable.build(partition_totals_df, subject, "partition")


def fit_weights(
    series: DataFrame, workbook: Workbook, subject: Sequence[str]
) -> DataFrame:
    """Add rebalanced metric and segment weights to rows with lifetime totals per partition."""
    has_measure_exprs = {
        f"reports_{name}": f"any(partition = 'all' AND lifetime_{name} != 0)"
        for name in weights.get_additive_measures(workbook)
    }
    rebalanced_df = weights.rebalance_segment_weights(
        series, workbook, subject, **has_measure_exprs
    )
    return weights.rebalance_revenue_metric_weights(rebalanced_df, workbook)


def compare(
    periods: DataFrame, workbook: Workbook, scaled_sum_expr: ScaledSumExpr
) -> DataFrame:
    """Compute metric rows per period, always for 'all' and for segments with data in either range."""
    reported_periods = periods.filter("partition = 'all' OR has_facts")
    return compare_metrics(reported_periods, workbook.formulas, scaled_sum_expr)


def grade_periods(
    periods: DataFrame, workbook: Workbook, scaled_sum_expr: ScaledSumExpr
) -> DataFrame:
    """Compute graded, weighted metric rows from periods with rebalanced weights.

    The 'all' rollup has weight 1 in addition to the segment weights, so a perfect score is about
    200. A segment without a configured weight is reported with weight 0.
    """
    metrics_df = compare(periods, workbook, scaled_sum_expr).filter(
        "metric_weights[metric_no] IS NOT NULL"
    )
    segment_weight = "if(partition = 'all', 1D, coalesce(segment_weight, 0D))"
    return (
        with_grade(metrics_df, workbook, BAND_TAB, "change")
        .selectExpr(
            "*",
            f"metric_weights[metric_no] * window_weight * {segment_weight} AS weight",
        )
        .selectExpr("*", "weight * grade_points AS math_eval")
    )


def grade(
    prefix_sums: PrefixSumTable, runs: DataFrame, workbook: Workbook
) -> DataFrame:
    """Return each run's scorecard rows, including metrics that dropped to zero."""
    periods = prefix_sums.transform(fit_weights, workbook, prefix_sums.subject).periods(
        runs, workbook
    )
    return grade_periods(periods, workbook, prefix_sums.ticks).select(
        *runs.columns, *DETAIL_COLUMNS
    )
