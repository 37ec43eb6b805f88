"""Streaming lifetime metrics for cohorts and individual shoppers."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import cast_money, total, sum_columns
from shopgrade.functions.dates import month_of, utc_date
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators import orders
from shopgrade.operators.merging import (
    NUM_BUCKETS,
    merge_aggregates,
    append_once,
    hash_bucket_expr,
    recompute_groups,
    replace_groups,
    upsert,
)
from shopgrade.operators.metrics import COHORT_METRICS, COHORT_SUMS
from shopgrade.operators.stacking import union_by_name
from shopgrade.session import run_concurrently
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Load, Outputs, Table
from shopgrade.sources.workspace import staged
from shopgrade.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_ACCOUNT_KEY = ["client_id", "customer_id"]


def stream_cohort_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``cohort_summary`` with lifetime metrics for each cohort.

    Rows with a null cohort date are quarantined in ``rows_without_cohort``.
    """
    outputs = Outputs(spark, output_dir)
    summary_table = outputs.table("cohort_summary", "year(cohort_date)")
    quarantine_table = outputs.table("rows_without_cohort")
    key_columns = ["client_id", "cohort_date"]
    count_columns = ["cohort_size", "subscribers", "one_off", "supplemental_orders"]
    money_columns = ["initial_revenue", "revenue", "marketing_spend"]
    aggregations = {
        **sum_columns(count_columns),
        **{name: cast_money(total(name)) for name in money_columns},
        **{
            name: COHORT_METRICS[f"cohort_{name}"].value(total)
            for name in ("ltr", "ltv")
        },
    }

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        measure_columns = aliased_columns(
            **{name: COHORT_SUMS[name] for name in count_columns + money_columns}
        )
        valid_df = batch_df.filter("cohort_date IS NOT NULL").select(
            *key_columns, *measure_columns
        )
        run_concurrently(
            [
                lambda: merge_aggregates(
                    summary_table, valid_df, key_columns, aggregations, load
                ),
                lambda: append_once(
                    quarantine_table, batch_df.filter("cohort_date IS NULL"), load
                ),
            ]
        )

    facts_df = Inputs(spark, input_dir).stream("cohort_monthly", pace.files_per_batch)
    result_df = run_stream(
        "cohort_summary", facts_df, process_batch, summary_table, outputs, pace
    )
    return result_df.select(
        *key_columns,
        *count_columns[:3],
        "initial_revenue",
        "supplemental_orders",
        "ltr",
        "ltv",
    )


def stream_shopper_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain ``shoppers`` with each account's cohort, type and net revenue from order changes.

    ``live_orders`` holds the latest version of each order, bucketed by order ID, and
    ``account_orders`` holds the same data bucketed by account. A change recomputes the order's
    current and previous accounts, reading and rewriting only the affected buckets.
    """
    outputs = Outputs(spark, output_dir)
    account_bucket_expr = hash_bucket_expr(_ACCOUNT_KEY, buckets)
    live_orders_table = outputs.table(
        "live_orders", hash_bucket_expr(["order_id"], buckets)
    )
    account_orders_table = outputs.table("account_orders", account_bucket_expr)
    shoppers_table = outputs.table("shoppers", account_bucket_expr)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if live_orders_table.has_applied(load):
            return
        order_ids_df = batch_df.select("order_id")
        with staged(
            union_by_name(
                [batch_df, *_read_existing_rows(live_orders_table, order_ids_df)]
            )
        ) as versions:
            accounts_df = versions.select(*_ACCOUNT_KEY).dropna().distinct()
            latest_df = orders.get_latest_versions(
                union_by_name(
                    [versions, *_read_existing_rows(account_orders_table, accounts_df)]
                )
            )
            replace_groups(
                account_orders_table,
                accounts_df,
                latest_df.filter("customer_id IS NOT NULL"),
            )
            recompute_groups(
                shoppers_table, account_orders_table, accounts_df, shopper_summary
            )
            # Commit last so a retried batch can still find its orders' previous accounts.
            upsert(
                live_orders_table,
                orders.get_latest_versions(versions),
                ["order_id"],
                [load],
            )

    changes_df = Inputs(spark, input_dir).stream("shop_orders", pace.files_per_batch)
    return run_stream(
        "shoppers", changes_df, process_batch, shoppers_table, outputs, pace
    )


def shopper_summary(versions: DataFrame) -> DataFrame:
    """Aggregate order versions into one row per account with at least one active order."""
    current_orders_df = orders.get_current_orders(
        versions, "customer_id", "target_type", "order_revenue", "order_refund"
    )
    return (
        current_orders_df.filter("customer_id IS NOT NULL")
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            *aliased_columns(
                cohort_date=month_of(utc_date("min(ordered_at)")),
                last_ordered_at="max(ordered_at)",
                orders="count(*)",
                net_revenue=cast_money(
                    f"{total('order_revenue')} - {total('order_refund')}"
                ),
                client_type_lifetime=orders.lifetime_type_expr(
                    f"any({orders.IS_SUBSCRIPTION})"
                ),
            )
        )
    )


def _read_existing_rows(table: Table, keys: DataFrame) -> list[DataFrame]:
    """Return a one-item list of the rows matching ``keys``, or ``[]`` if the table does not exist."""
    if not table.exists:
        return []
    return [table.read(table.partitions_of(keys)).join(keys, keys.columns, "left_semi")]
