"""Audits of the data that scorecards exclude or cannot grade."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import cast_money, total
from shopgrade.functions.expressions import aliased_columns
from shopgrade.functions.grades import NOT_GRADED
from shopgrade.operators import revenue
from shopgrade.operators.calendar import BOUND_COLUMNS, with_ranges
from shopgrade.operators.grading import DROPPED_TO_ZERO
from shopgrade.operators.ledger import CLIENT_KEY, PrefixSumTable
from shopgrade.operators.marketing import DAILY_KEY
from shopgrade.operators.metrics import SIDES
from shopgrade.operators.postings import sum_counters, encode_measures
from shopgrade.operators.stacking import union_by_name, union_with_label
from shopgrade.plans.scoring import FEEDS_BY_SCORECARD, RUN_KEY, ScoringPlanner
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.schemas import MEASURES, SEGMENT

log = logging.getLogger(__name__)


def data_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each client's available segments and measures to show what can be graded."""
    inputs = Inputs(spark, input_dir)
    measures = sorted(MEASURES["revenue_facts"])
    revenue_profile_df = (
        inputs.read("revenue_facts")
        .groupBy("client_id", *aliased_columns(segment=SEGMENT))
        .agg(
            *aliased_columns(
                **_date_range_aggregates("order_date", "order_date"),
                **{m: total(m) for m in measures},
            )
        )
        .groupBy("client_id")
        .agg(
            *aliased_columns(
                segments="sort_array(collect_list(segment))",
                **_date_range_aggregates("first_date", "last_date"),
                **{name: f"sum({name}) != 0" for name in measures},
            )
        )
    )
    marketing_profile_df = (
        inputs.read("marketing_facts")
        .groupBy("client_id")
        .agg(
            *aliased_columns(
                subscribers="sum(new_customers_subscribers)",
                spend="sum(marketing_spend)",
            )
        )
    )
    absent_measures_sql = ", ".join(f"if({name}, NULL, '{name}')" for name in measures)
    return revenue_profile_df.join(
        marketing_profile_df, "client_id", "full"
    ).selectExpr(
        "client_id",
        "coalesce(segments, array()) AS segments",
        f"array_compact(array({absent_measures_sql})) AS absent_measures",
        "coalesce(subscribers != 0, false) AS has_subscribers",
        "coalesce(spend != 0, false) AS has_spend",
        "first_date",
        "last_date",
    )


def missing_weight_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the segments in each revenue run that have no weight, along with their revenue.

    Each fact row is counted once, even if the run's date ranges overlap. Publishes
    ``missing_weights`` and logs a warning if it is not empty.
    """
    planner = ScoringPlanner.open(spark, input_dir)
    workbook = planner.workbook("revenue")
    encoded_df = revenue.encode_revenue_facts(
        planner.inputs.read("revenue_facts"), ["order_revenue"]
    )
    has_weight = encoded_df.segment.isin(
        [segment.name for segment in workbook.segments]
    )
    daily_df = revenue.aggregate_daily_totals(
        encoded_df.filter("segment IS NOT NULL").filter(~has_weight)
    )
    prefix_sums = PrefixSumTable.build(
        daily_df.repartition(*CLIENT_KEY), CLIENT_KEY, "segment"
    )

    preceding_window = (
        "PARTITION BY client_id, as_of ORDER BY low, high"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    first_uncovered_date = (
        f"greatest(low, date_add(max(high) OVER ({preceding_window}), 1))"
    )
    ranges_df = with_ranges(planner.runs("revenue"), workbook.windows).selectExpr(
        "*", f"least({first_uncovered_date}, date_add(high, 1)) AS new_from"
    )
    audit_df = (
        prefix_sums.join(ranges_df)
        .filter(f"{prefix_sums.sum_between('fact_rows', 'low', 'high')} > 0")
        .groupBy("client_id", "as_of", "segment")
        .agg(
            *aliased_columns(
                windows="count(DISTINCT date_field)",
                fact_rows=total(
                    prefix_sums.sum_between("fact_rows", "new_from", "high")
                ),
                order_revenue=cast_money(
                    total(prefix_sums.sum_between("order_revenue", "new_from", "high"))
                ),
            )
        )
    )
    published_df = Outputs(spark, output_dir).publish("missing_weights", audit_df)
    if missing_count := published_df.count():
        log.warning(
            "in %d cases, a revenue run meets a segment without a weight", missing_count
        )
    return published_df


def vanished_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the rows excluded because their value dropped to zero, and the weight lost."""
    planner = ScoringPlanner.open(spark, input_dir)
    excluded_df = planner.summarize(
        lambda name, runs_df: planner.graded(name, runs_df).filter(DROPPED_TO_ZERO)
    )
    return excluded_df.fillna("all", ["partition"]).selectExpr(
        *RUN_KEY,
        "variable",
        "date_field",
        "partition",
        "comparison_value",
        "weight AS lost_weight",
    )


def ungraded_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize, per metric, the count and weight of rows that match no band and earn no points.

    The minimum and maximum change show how far the metric's bands would have to be extended.
    """
    planner = ScoringPlanner.open(spark, input_dir)

    def summarize_ungraded(scorecard: str, runs_df: DataFrame) -> DataFrame:
        metrics_df = planner.metrics(scorecard, runs_df).selectExpr(
            "*", f"math_eval IS NULL OR grade = '{NOT_GRADED}' AS is_ungraded"
        )
        aggs = {
            "ungraded_rows": "count(*)",
            "ungraded_weight": "sum(weight)",
            "least_change": "min(change)",
            "greatest_change": "max(change)",
        }
        ungraded_aggs = {
            name: f"{expr} FILTER (WHERE is_ungraded)" for name, expr in aggs.items()
        }
        return metrics_df.groupBy("variable").agg(
            *aliased_columns(detail_rows="count(*)", **ungraded_aggs)
        )

    return planner.summarize(summarize_ungraded).filter("ungraded_rows > 0")


def window_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the days with data in both periods of each revenue and marketing run's windows.

    When coverage is unequal, a change reflects gaps in the feed more than the shop's performance.
    """
    planner = ScoringPlanner.open(spark, input_dir)

    def compute_coverage(scorecard: str) -> DataFrame:
        runs_df = planner.runs(scorecard)
        encoded_df = encode_measures(
            planner.inputs.read(FEEDS_BY_SCORECARD[scorecard][0]), DAILY_KEY, []
        )
        prefix_sums = PrefixSumTable.build(
            sum_counters(
                union_by_name([encoded_df, runs_df.select("client_id")]), *DAILY_KEY
            )
        )
        coverage_exprs = {}
        for period, (start, end) in zip(
            SIDES, (BOUND_COLUMNS[:2], BOUND_COLUMNS[2:]), strict=True
        ):
            coverage_exprs[f"{period}_days"] = f"datediff({end}, {start}) + 1"
            coverage_exprs[f"{period}_days_present"] = prefix_sums.days_between(
                start, end
            )
        windows_df = prefix_sums.join(planner.calendar(scorecard, runs_df))
        return windows_df.select(
            *runs_df.columns, "date_field", *aliased_columns(**coverage_exprs)
        )

    return union_with_label(
        "tree_name", {name: compute_coverage(name) for name in ("revenue", "marketing")}
    )


def _date_range_aggregates(start_column: str, end_column: str) -> dict[str, str]:
    return {"first_date": f"min({start_column})", "last_date": f"max({end_column})"}
