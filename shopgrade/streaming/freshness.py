"""Freshness monitoring for the nightly loads of the daily feeds."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import sums
from shopgrade.functions.dates import quarter_of, utc_date
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.merging import merge_aggregates, recompute_groups
from shopgrade.operators.stacking import union_with_label
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Load, Outputs
from shopgrade.sources.schemas import DAILY_FEEDS, LATE_AFTER_DAYS
from shopgrade.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_FEED_LOAD_KEY = ("feed", "load_date")
_FRESHNESS_AGGREGATES = sums(["row_count", "late_rows", "undated_rows"]) | {
    "max_lag_days": "max(max_lag_days)",
    "newest_order_date": "max(newest_order_date)",
}


def stream_feed_freshness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``feed_freshness`` with row counts, client counts and lag per feed and load date.

    Distinct client counts are not additive across batches, so metrics are stored per client in
    ``client_loads`` and rolled up for the load dates affected by each batch.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    client_loads_table = outputs.table("client_loads", quarter_of("load_date"))
    freshness_table = outputs.table("feed_freshness")
    feed_streams = {
        name: inputs.stream(name, pace.files_per_batch).selectExpr(
            "client_id", "order_date", f"{utc_date('loaded_at')} AS load_date"
        )
        for name in DAILY_FEEDS
    }
    metrics_df = union_with_label("feed", feed_streams).select(
        *_FEED_LOAD_KEY,
        "client_id",
        *aliased_columns(
            row_count="1L",
            late_rows=f"if(datediff(load_date, order_date) > {LATE_AFTER_DAYS}, 1L, 0L)",
            undated_rows="if(order_date IS NULL, 1L, 0L)",
            max_lag_days="datediff(load_date, order_date)",
            newest_order_date="order_date",
        ),
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        merge_aggregates(
            client_loads_table,
            batch_df,
            [*_FEED_LOAD_KEY, "client_id"],
            _FRESHNESS_AGGREGATES,
            load,
        )
        recompute_groups(
            freshness_table,
            client_loads_table,
            batch_df.select(*_FEED_LOAD_KEY).distinct(),
            _roll_up,
        )

    return run_stream(
        "feed_freshness", metrics_df, process_batch, freshness_table, outputs, pace
    )


def _roll_up(per_client: DataFrame) -> DataFrame:
    aggregations = {
        "row_count": "sum(row_count)",
        "client_count": "count(*)",
    } | _FRESHNESS_AGGREGATES
    return per_client.groupBy(*_FEED_LOAD_KEY).agg(*aliased_columns(**aggregations))
