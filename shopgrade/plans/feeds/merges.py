"""Incremental merges into the daily revenue and current orders tables.

Both jobs read only files that have not been merged yet, regardless of row timestamps.
"""

import datetime
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import cast_money
from shopgrade.functions.dates import month_of
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.merging import merge_aggregates, sync_partitions
from shopgrade.operators.orders import NOT_CANCELLED, ORDER_MONTH, merge_versions
from shopgrade.sources.deliveries import Delivery, iter_pending_deliveries
from shopgrade.sources.files import with_source
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Load, Outputs, Table
from shopgrade.sources.schemas import COLUMNS, MEASURES, MONEY
from shopgrade.sources.witnesses import validate_and_record_delivery
from shopgrade.sources.workspace import staged

# Timestamps that split a backlog into separately committed loads.
LOAD_CUTOFFS = (
    datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC),
    datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC),
)

_DAILY_KEY = ("client_id", "order_date", "customer_type", "target_type")
_DAILY_AGGREGATES = {
    name: (
        cast_money(f"sum({name})")
        if COLUMNS["revenue_facts"][name] == MONEY
        else f"sum({name})"
    )
    for name in MEASURES["revenue_facts"]
} | {"source_rows": "sum(source_rows)", "last_loaded_at": "max(last_loaded_at)"}
_EPOCH = datetime.datetime.fromtimestamp(0, datetime.UTC)


def revenue_daily_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime.datetime] = LOAD_CUTOFFS,
    restate: bool = False,
) -> DataFrame:
    """Merge revenue files delivered since the last run into ``revenue_daily``, and return it.

    ``revenue_daily_files`` tracks the merged files. New files are applied in loads split on
    ``loaded_at``. An interrupted run resumes after its last committed load, and a rerun is a
    no-op. Files are identified by content, so they can safely be moved, renamed or copied again.

    The merge is additive, so files that were modified or compacted after being merged are rejected,
    unless ``restate`` marks the input as a full snapshot of the feed. In that case, the months that
    differ are synced to the input.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("revenue_daily", month_of("order_date"))
    source_dir, paths = inputs.files("revenue_facts")
    for delivery in iter_pending_deliveries(
        outputs, "revenue_daily", source_dir, paths, restate=restate
    ):
        facts_df = inputs.read_files("revenue_facts", delivery.paths).select(
            *COLUMNS["revenue_facts"]
        )
        validate_and_record_delivery(
            outputs, "revenue_daily", delivery, with_source(facts_df)
        )
        if delivery.restates:
            with staged(
                _with_audit_columns(facts_df)
                .groupBy(*_DAILY_KEY)
                .agg(*aliased_columns(**_DAILY_AGGREGATES))
            ) as daily_df:
                sync_partitions(table, daily_df, delivery.restated)
        else:
            for batch_df, load in _iter_pending_loads(
                table, delivery, facts_df, "loaded_at", cuts
            ):
                merge_revenue_load(table, batch_df, load)
    return table.read()


def merge_revenue_load(table: Table, facts_df: DataFrame, load: Load) -> None:
    """Merge one load into daily revenue exactly once, including late-arriving facts of any age."""
    merge_aggregates(
        table,
        _with_audit_columns(facts_df),
        _DAILY_KEY,
        _DAILY_AGGREGATES,
        load,
        spread=True,
    )


def current_orders_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime.datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert the order change feed into ``orders``, and return the orders that are not cancelled.

    New and modified files are applied in loads split on ``updated_at``, and tracked in
    ``orders_files``. Merging a duplicate or already superseded version is a no-op.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("orders", ORDER_MONTH)
    for delivery in iter_pending_deliveries(
        outputs, "orders", *inputs.files("shop_orders"), repeatable=True
    ):
        versions_df = inputs.read_files("shop_orders", delivery.paths)
        for batch_df, load in _iter_pending_loads(
            table, delivery, versions_df, "updated_at", cuts
        ):
            merge_versions(table, batch_df, [load])
    return table.read().filter(NOT_CANCELLED)


def _with_audit_columns(facts_df: DataFrame) -> DataFrame:
    return facts_df.selectExpr("*", "1L AS source_rows", "loaded_at AS last_loaded_at")


def _iter_pending_loads(
    table: Table,
    delivery: Delivery,
    df: DataFrame,
    timestamp_col: str,
    cuts: Sequence[datetime.datetime],
) -> Iterator[tuple[DataFrame, Load]]:
    """Yield a delivery's uncommitted loads. The final load marks the delivery as complete."""
    watermark = table.last_load(delivery.progress)
    cutoff_micros = {
        (cutoff - _EPOCH) // datetime.timedelta(microseconds=1) for cutoff in cuts
    }
    pending_cutoffs = sorted(
        cutoff for cutoff in cutoff_micros if watermark is None or cutoff > watermark
    )
    for start, end in pairwise([watermark, *pending_cutoffs, None]):
        start_filter = (
            "true" if start is None else f"{timestamp_col} >= timestamp_micros({start})"
        )
        if end is None:
            yield df.filter(f"{start_filter} OR {timestamp_col} IS NULL"), delivery.load
        elif not (
            batch_df := df.filter(
                f"{start_filter} AND {timestamp_col} < timestamp_micros({end})"
            )
        ).isEmpty():
            yield batch_df, Load(delivery.progress, end)
