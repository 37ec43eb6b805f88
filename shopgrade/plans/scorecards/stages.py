"""Intermediate scorecard results, used to explain and verify grades."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import total
from shopgrade.functions.expressions import nested_literal, aliased_columns
from shopgrade.operators import cohort, marketing, revenue, weights
from shopgrade.operators.ledger import CLIENT_KEY
from shopgrade.operators.postings import decode_measures
from shopgrade.operators.stacking import union_by_name
from shopgrade.operators.workbooks import Workbook
from shopgrade.plans.scoring import FEEDS_BY_SCORECARD, ScoringPlanner
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.schemas import SEGMENT

_ROW_KEY = ("client_id", "as_of", "variable", "date_field")
_VALUE_COLUMNS = ("currentvalue", "comparison_value", "change")


def marketing_daily_with_traffic(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``marketing_daily``: marketing totals per client and day, with site traffic."""
    inputs = Inputs(spark, input_dir)
    feeds = inputs.read("marketing_facts"), inputs.read("traffic_daily")
    counters_df = marketing.build_daily_counters(*feeds, marketing.DAILY_MEASURES)
    daily_df = decode_measures(
        counters_df, marketing.DAILY_KEY, marketing.DAILY_MEASURES
    )
    return Outputs(spark, output_dir).publish("marketing_daily", daily_df)


def revenue_period_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each configured revenue metric period over period, by segment and overall."""
    planner = ScoringPlanner.open(spark, input_dir)
    runs_df = planner.runs("revenue")
    workbook = planner.workbook("revenue")
    prefix_sums = planner.history("revenue", runs_df, workbook)
    metrics_df = revenue.compare(
        prefix_sums.periods(runs_df, workbook), workbook, prefix_sums.ticks
    )
    return metrics_df.select(*_ROW_KEY, "partition", *_VALUE_COLUMNS)


def marketing_period_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each configured marketing metric period over period for every window."""
    return _marketing_metrics(ScoringPlanner.open(spark, input_dir)).select(
        *_ROW_KEY, *_VALUE_COLUMNS
    )


def marketing_blended_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the level, change and blended grades of each marketing metric."""
    planner = ScoringPlanner.open(spark, input_dir)
    graded_df = marketing.with_blended_grade(
        _marketing_metrics(planner), planner.workbook("marketing")
    )
    return graded_df.select(
        *_ROW_KEY, *_VALUE_COLUMNS, "change_grade", "absolute_grade", "points", "grade"
    )


def channel_spend_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each material channel's share of ad spend in both periods, and the change."""
    planner = ScoringPlanner.open(spark, input_dir)
    spend_mix_df = planner.spend_mix(
        planner.runs("marketing"), planner.workbook("marketing")
    )
    return spend_mix_df.select(*_ROW_KEY, *_VALUE_COLUMNS)


def cohort_period_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare cohort size, value and repurchase metrics period over period."""
    planner = ScoringPlanner.open(spark, input_dir)
    runs_df = planner.runs("cohort")
    workbook = planner.workbook("cohort")
    spans_df = planner.history("cohort", runs_df, workbook)
    return cohort.compute_metrics(spans_df, runs_df, workbook).select(
        *_ROW_KEY, *_VALUE_COLUMNS
    )


def fit_segment_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each client's segment weights, redistributing those of segments with no history."""
    planner = ScoringPlanner.open(spark, input_dir)
    workbook = planner.workbook("revenue")
    facts_df = planner.inputs.read("revenue_facts")
    segments_df = facts_df.selectExpr("client_id", f"{SEGMENT} AS partition").distinct()
    rebalanced_df = weights.rebalance_segment_weights(
        segments_df, workbook, CLIENT_KEY
    ).withColumnsRenamed({"partition": "segment", "segment_weight": "weight"})
    return weights.with_ranks(
        rebalanced_df, workbook.segments, "segment", "segments_refitted"
    )


def fit_revenue_metric_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebalance each client's revenue metric weights to exclude measures it does not report."""
    planner = ScoringPlanner.open(spark, input_dir)
    workbook = planner.workbook("revenue")
    reported_flags = {
        f"reports_{m}": f"{total(m)} != 0"
        for m in weights.get_additive_measures(workbook)
    }
    history_df = _aggregate_per_client(planner, "revenue", reported_flags)
    return _ranked_metrics(
        weights.rebalance_revenue_metric_weights(history_df, workbook), workbook
    )


def fit_marketing_metric_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each client's marketing metric weights, without ``cts`` if it has no subscribers."""
    planner = ScoringPlanner.open(spark, input_dir)
    workbook = planner.workbook("marketing")
    measure = weights.SUBSCRIBER_MEASURE
    history_df = _aggregate_per_client(
        planner, "marketing", {f"lifetime_{measure}": total(measure)}
    )
    return _ranked_metrics(
        weights.fit_marketing_metrics(history_df, workbook), workbook
    )


def _marketing_metrics(planner: ScoringPlanner) -> DataFrame:
    runs_df = planner.runs("marketing")
    workbook = planner.workbook("marketing")
    return marketing.compare(
        planner.history("marketing", runs_df, workbook), runs_df, workbook
    )


def _aggregate_per_client(
    planner: ScoringPlanner, scorecard: str, aggs: dict[str, str]
) -> DataFrame:
    """Aggregate the full history of every client that has facts or a run."""
    facts_df = planner.inputs.read(FEEDS_BY_SCORECARD[scorecard][0])
    combined_df = union_by_name([facts_df, planner.runs(scorecard).select("client_id")])
    return combined_df.groupBy("client_id").agg(
        *aliased_columns(fact_rows="count(loaded_at)", **aggs)
    )


def _ranked_metrics(rebalanced_df: DataFrame, workbook: Workbook) -> DataFrame:
    metric_names = nested_literal(list(workbook.formulas), "array<string>")
    exploded_df = rebalanced_df.withColumn("names", metric_names).selectExpr(
        "*", "inline(arrays_zip(names, metric_weights)) AS (variable, weight)"
    )
    return weights.with_ranks(
        exploded_df, workbook.metrics, "variable", "metrics_refitted"
    )
