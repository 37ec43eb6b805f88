"""Data quality checks to run on the fact feeds before relying on a score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import cast_money, sum_columns
from shopgrade.functions.dates import month_of, utc_date
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.metrics import COHORT_SUMS
from shopgrade.operators.sizing import tasks_for
from shopgrade.operators.stacking import union_by_name, union_with_label
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.schemas import (
    COLUMNS,
    DAILY_FEEDS,
    FEEDS,
    LATE_AFTER_DAYS,
    MEASURES,
)

# Feeds reconcile if they differ by at most this fraction of the marketing feed's value.
RECONCILIATION_TOLERANCE = "0.05"

_QUALITY_FLAGS = ("undated", "null_measure", "negative", "late")


def fact_quality_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate, undated, incomplete, negative and late rows per feed and client.

    Publishes ``flagged_<feed>``: the flagged rows, deduplicated, with ``copies`` and ``reasons``.
    """
    feeds = Inputs(spark, input_dir).read_all(FEEDS)
    published = Outputs(spark, output_dir).publish_all(
        **{f"flagged_{name}": get_flagged_rows(df, name) for name, df in feeds.items()}
    )
    count_exprs = {
        "repeated_rows": "copies - 1",
        **{
            f"{flag}_rows": f"if(array_contains(reasons, '{flag}'), copies, 0)"
            for flag in _QUALITY_FLAGS
        },
    }
    counts_by_feed = {
        name: union_by_name(
            [
                df.selectExpr("client_id", "1L AS row_count"),
                published[f"flagged_{name}"].select(
                    "client_id", *aliased_columns(**count_exprs)
                ),
            ]
        )
        for name, df in feeds.items()
    }
    by_client = union_with_label("feed", counts_by_feed).groupBy("feed", "client_id")
    return by_client.agg(*aliased_columns(**sum_columns(["row_count", *count_exprs])))


def get_flagged_rows(df: DataFrame, feed: str) -> DataFrame:
    """Return the distinct rows of a feed that fail at least one data quality check."""
    is_monthly = feed not in DAILY_FEEDS
    due_date_expr = "last_day(activity_month)" if is_monthly else "order_date"
    failure_conditions = {
        "repeated": "copies > 1",
        "undated": f"{due_date_expr} IS NULL"
        + (" OR cohort_date IS NULL" if is_monthly else ""),
        "null_measure": " OR ".join(f"{name} IS NULL" for name in MEASURES[feed]),
        "negative": " OR ".join(f"{name} < 0" for name in MEASURES[feed]),
        "late": f"datediff({utc_date('loaded_at')}, {due_date_expr}) > {LATE_AFTER_DAYS}",
    }
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in failure_conditions.items()
    )
    # Nearly all rows are distinct, so partial aggregation before the shuffle would waste memory.
    return (
        df.repartition(tasks_for(df), *COLUMNS[feed])
        .groupBy(*(f"`{name}`" for name in df.columns))
        .agg(*aliased_columns(copies="count(*)"))
        .filter(" OR ".join(failure_conditions.values()))
        .selectExpr("*", f"array_compact(array({reasons_sql})) AS reasons")
    )


def fact_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the marketing feed's revenue, spend and new customers against the other feeds."""
    measures_by_feed = {
        "marketing_facts": {
            "revenue": "order_revenue",
            "spend": "marketing_spend",
            "customers": "new_customers",
        },
        "revenue_facts": {"other_revenue": "order_revenue"},
        "channel_spend": {"other_spend": "marketing_spend"},
        "cohort_monthly": {"other_customers": COHORT_SUMS["cohort_size"]},
    }
    combined_df = union_by_name(
        df.select(
            "client_id",
            *aliased_columns(
                month_start=month_of(
                    "order_date" if name in DAILY_FEEDS else "cohort_date"
                )
            ),
            *aliased_columns(**measures_by_feed[name]),
        )
        for name, df in Inputs(spark, input_dir).read_all(measures_by_feed).items()
    )
    within_tolerance = " AND ".join(
        f"abs({name} - other_{name}) <= abs({name}) * {RECONCILIATION_TOLERANCE}"
        for name in measures_by_feed["marketing_facts"]
    )
    return (
        combined_df.filter("month_start IS NOT NULL")
        .groupBy("client_id", "month_start")
        .agg(
            *aliased_columns(
                **sum_columns(
                    name for measures in measures_by_feed.values() for name in measures
                )
            )
        )
        .selectExpr(
            "client_id",
            "month_start",
            f"{cast_money('revenue - other_revenue')} AS revenue_gap",
            f"{cast_money('spend - other_spend')} AS spend_gap",
            "customers - other_customers AS customer_gap",
            f"{within_tolerance} AS agrees",
        )
    )


def feed_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each client's missing date ranges in every daily feed, up to the feed's latest date."""
    feeds = Inputs(spark, input_dir).read_all(DAILY_FEEDS)
    dates_by_feed = {
        name: df.select("client_id", "order_date").dropna()
        for name, df in feeds.items()
    }
    dates_df = union_with_label("feed", dates_by_feed).distinct()
    latest_dates_df = dates_df.groupBy("feed").agg(
        *aliased_columns(last_day="max(order_date)")
    )
    next_date_expr = (
        "lead(order_date) OVER (PARTITION BY feed, client_id ORDER BY order_date)"
    )
    return (
        dates_df.selectExpr("*", f"date_sub({next_date_expr}, 1) AS before_next")
        .filter("before_next IS NULL OR before_next > order_date")
        # Safe to broadcast: one row per feed.
        .join(F.broadcast(latest_dates_df), "feed")
        .selectExpr(
            "feed",
            "client_id",
            "date_add(order_date, 1) AS gap_start",
            "coalesce(before_next, last_day) AS gap_end",
            "datediff(coalesce(before_next, last_day), order_date) AS days",
            "before_next IS NULL AS is_open",
        )
        .filter("days > 0")
    )
