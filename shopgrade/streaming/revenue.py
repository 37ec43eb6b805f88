"""Streaming revenue metrics and grades."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import cast_money, total, sum_columns
from shopgrade.functions.dates import month_of, utc_date
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.operators.grading import with_grade
from shopgrade.operators.merging import merge_aggregates, append_once, upsert, anti_join
from shopgrade.operators.metrics import (
    REVENUE_METRICS,
    build_additive_metrics,
    with_change,
)
from shopgrade.operators.revenue import EXPLODE_PARTITIONS_EXPR
from shopgrade.operators.sizing import tasks_for
from shopgrade.operators.tabs import BAND_TAB
from shopgrade.plans.scoring import ScoringPlanner
from shopgrade.session import run_concurrently
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Load, Outputs
from shopgrade.sources.schemas import SEGMENT
from shopgrade.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_revenue_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_revenue`` with daily segment and overall totals, deduplicating redelivered rows.

    Duplicates share the same ``loaded_at``, so each batch is checked only against the matching
    monthly partitions of ``seen_revenue_facts``. Rows with a null order date are quarantined in
    ``undated_revenue_facts``.
    """
    outputs = Outputs(spark, output_dir)
    daily_table = outputs.table("live_revenue", month_of("order_date"))
    seen_table = outputs.table("seen_revenue_facts", month_of(utc_date("loaded_at")))
    quarantine_table = outputs.table("undated_revenue_facts")
    aggregations = {
        "order_revenue": cast_money(total("order_revenue")),
        **sum_columns(["num_orders", "num_orders_with_revenue"]),
        "aov": REVENUE_METRICS["aov"].value(total),
    }
    key_columns = ["client_id", "order_date", "partition"]

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if seen_table.has_applied(load):
            return
        candidates_df = batch_df
        if seen_table.exists:
            seen_df = seen_table.read(seen_table.partitions_of(batch_df))
            candidates_df = anti_join(candidates_df, seen_df, batch_df.columns)
        deduplicated_df = seen_table.arrange(
            candidates_df, batch_df.columns, tasks_for(batch_df)
        ).distinct()
        # Commit last so a retried batch does not drop its own rows as duplicates.
        with seen_table.appending(deduplicated_df.drop("part"), load) as new_facts_df:
            dated_df = new_facts_df.filter("order_date IS NOT NULL").selectExpr(
                "*", f"{SEGMENT} AS segment"
            )
            exploded_df = dated_df.selectExpr("*", EXPLODE_PARTITIONS_EXPR)
            run_concurrently(
                [
                    lambda: merge_aggregates(
                        daily_table,
                        exploded_df,
                        key_columns,
                        aggregations,
                        load,
                        spread=True,
                    ),
                    lambda: append_once(
                        quarantine_table,
                        new_facts_df.filter("order_date IS NULL"),
                        load,
                    ),
                ]
            )

    facts_df = Inputs(spark, input_dir).stream("revenue_facts", pace.files_per_batch)
    result_df = run_stream(
        "live_revenue", facts_df, process_batch, daily_table, outputs, pace
    )
    return result_df.drop("num_orders_with_revenue")


def stream_month_grades(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``month_grades`` with each client's monthly revenue, graded on year-over-year change.

    Each fact contributes to its own month and to the comparison value for the same month of the
    next year, so a late-arriving row updates both.
    """
    planner = ScoringPlanner.open(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    workbook = replace(
        planner.workbook("revenue"), formulas=build_additive_metrics(["order_revenue"])
    )
    grades_table = outputs.table("month_grades", "year(month_start)")
    key_columns = ["client_id", "month_start"]
    current_month = record(month_start=month_of("order_date"), is_own="true")
    next_year_month = record(
        month_start=f"add_months({month_of('order_date')}, 12)", is_own="false"
    )
    monthly_df = (
        planner.inputs.stream("revenue_facts", pace.files_per_batch)
        .filter("order_date IS NOT NULL")
        .selectExpr(
            "client_id",
            "order_revenue",
            f"inline(array({current_month}, {next_year_month}))",
        )
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                has_rows="any(is_own)",
                currentvalue=f"double({total('if(is_own, order_revenue, NULL)')})",
                comparison_value=f"double({total('if(is_own, NULL, order_revenue)')})",
            )
        )
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        yoy_df = with_change(
            batch_df.filter("has_rows").selectExpr("*", "0 AS metric_no")
        )
        graded_df = with_grade(yoy_df, workbook, BAND_TAB, "change")
        upsert(
            grades_table,
            graded_df.drop("has_rows", "metric_no", "grade_points"),
            key_columns,
        )

    return run_stream(
        "month_grades", monthly_df, process_batch, grades_table, outputs, pace
    )
