"""Streaming conversion metrics and channel-mix alerts."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import safe_divide, total, sum_columns
from shopgrade.functions.dates import quarter_of, week_of
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.operators.marketing import MIN_SPEND_SHARE
from shopgrade.operators.merging import recompute_groups, upsert
from shopgrade.operators.metrics import MARKETING_METRICS
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Load, Outputs
from shopgrade.sources.workspace import staged
from shopgrade.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_WEEKLY_KEY = ("client_id", "week_start")


def stream_marketing_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_conversion``, combining daily marketing spend and traffic in any arrival order.

    Both streams are unioned into one aggregation. Unlike a stream-stream join, this keeps one state
    row per client and day instead of every fact, and avoids join fan-out.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    conversion_table = outputs.table("live_conversion", quarter_of("order_date"))
    key_columns = ["client_id", "order_date"]
    spend_df = inputs.stream("marketing_facts", pace.files_per_batch).selectExpr(
        *key_columns, "marketing_spend", "false AS is_traffic"
    )
    traffic_df = inputs.stream("traffic_daily", pace.files_per_batch).selectExpr(
        *key_columns, "visits", "total_purchasers", "true AS is_traffic"
    )
    daily_df = (
        union_by_name([spend_df, traffic_df])
        .filter("order_date IS NOT NULL")
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                **sum_columns(["marketing_spend", "visits", "total_purchasers"]),
                has_traffic="any(is_traffic)",
                has_marketing="any(NOT is_traffic)",
            )
        )
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        conversion_df = batch_df.filter("has_marketing").selectExpr(
            "* EXCEPT (has_marketing)",
            f"{MARKETING_METRICS['cvr'].value()} AS cvr",
            f"{safe_divide('marketing_spend', 'visits')} AS cost_per_visit",
        )
        upsert(conversion_table, conversion_df, key_columns)

    return run_stream(
        "live_conversion", daily_df, process_batch, conversion_table, outputs, pace
    )


def stream_channel_mix_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``channel_mix_alerts`` with the weeks when a channel crossed ``MIN_SPEND_SHARE``.

    Alerts for each week affected by a batch are recomputed from ``channel_weeks``, which also
    retracts alerts invalidated by late-arriving rows.
    """
    outputs = Outputs(spark, output_dir)
    weekly_table = outputs.table("channel_weeks", quarter_of("week_start"))
    alerts_table = outputs.table("channel_mix_alerts", "year(week_start)")
    key_columns = [*_WEEKLY_KEY, "marketing_channel"]
    current_week = record(week_start=week_of("order_date"), is_own="true")
    next_week = record(
        week_start=f"date_add({week_of('order_date')}, 7)", is_own="false"
    )
    weekly_spend_df = (
        Inputs(spark, input_dir)
        .stream("channel_spend", pace.files_per_batch)
        .filter("order_date IS NOT NULL AND marketing_channel IS NOT NULL")
        .selectExpr("*", f"inline(array({current_week}, {next_week}))")
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                spend=total("if(is_own, marketing_spend, NULL)"),
                previous_spend=total("if(is_own, NULL, marketing_spend)"),
            )
        )
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with staged(batch_df) as updates_df:
            upsert(weekly_table, updates_df, key_columns)
            recompute_groups(
                alerts_table,
                weekly_table,
                updates_df.select(*_WEEKLY_KEY).distinct(),
                crossings,
            )

    return run_stream(
        "channel_mix_alerts",
        weekly_spend_df,
        process_batch,
        alerts_table,
        outputs,
        pace,
    )


def crossings(weeks: DataFrame) -> DataFrame:
    """Return channels whose share crossed ``MIN_SPEND_SHARE`` between consecutive weeks with spend."""
    window_clause = f"OVER (PARTITION BY {', '.join(_WEEKLY_KEY)})"
    return (
        weeks.select(
            "*",
            *aliased_columns(
                total=f"sum(spend) {window_clause}",
                before=f"sum(previous_spend) {window_clause}",
            ),
        )
        .filter("total > 0 AND before > 0")
        .selectExpr(
            *_WEEKLY_KEY,
            "marketing_channel",
            f"{safe_divide('spend', 'total')} AS share",
            f"{safe_divide('previous_spend', 'before')} AS previous_share",
        )
        .filter(
            f"(share >= {MIN_SPEND_SHARE}D) != (previous_share >= {MIN_SPEND_SHARE}D)"
        )
        .selectExpr("*", "if(share > previous_share, 'entered', 'left') AS direction")
    )
