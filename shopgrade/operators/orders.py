"""Process the order change feed: deduplicate versions, identify shoppers and number orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgrade.functions.dates import month_of, utc_date
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.merging import latest
from shopgrade.sources.outputs import Load, Table
from shopgrade.sources.workspace import staged

ORDER_DATE = utc_date("ordered_at")
ORDER_MONTH = month_of(ORDER_DATE)
NOT_CANCELLED = "NOT order_status <=> 'cancelled'"
IS_SUBSCRIPTION = "target_type <=> 'Subscription'"

# Identifies a customer account within a client, or a single guest order.
SHOPPER_KEY = ("client_id", "is_guest", "shopper")


def lifetime_type_expr(has_subscribed: str) -> str:
    """Return SQL that labels a shopper 'Subscriber' if they ever subscribed, else 'One-Off'."""
    return f"if({has_subscribed}, 'Subscriber', 'One-Off')"


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, including cancelled orders."""
    return latest(versions, ["order_id"], "updated_at")


def get_current_orders(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest ID, client, timestamp and ``extra_cols`` of each non-cancelled order."""
    output_cols = ["order_id", "client_id", "ordered_at", *extra_cols]
    latest_df = get_latest_versions(
        versions.select(*output_cols, "updated_at", "order_status")
    )
    return latest_df.filter(NOT_CANCELLED).select(*output_cols)


def merge_versions(
    table: Table, versions: DataFrame, loads: Sequence[Load] = ()
) -> None:
    """Merge order versions, which may arrive out of order, into a table partitioned by order time.

    Cancelled orders are kept as tombstones, so a late-arriving older version cannot restore them.
    An update may change the order's timestamp, so its previous partition is rewritten too.
    """
    if not table.exists:
        table.write(get_latest_versions(versions), loads=loads)
        return
    with staged(get_latest_versions(versions)) as changes:
        existing_df = table.read().join(
            changes.select("order_id"), "order_id", "left_semi"
        )
        affected_partitions = table.partitions_of(existing_df.unionByName(changes))
        table.write(
            get_latest_versions(table.read(affected_partitions).unionByName(changes)),
            affected_partitions,
            loads,
        )


def with_shopper(orders: DataFrame) -> DataFrame:
    """Add the ``SHOPPER_KEY`` columns and ``order_date``. Each guest order is a separate shopper."""
    return orders.selectExpr(
        "*",
        "customer_id IS NULL AS is_guest",
        "coalesce(customer_id, order_id) AS shopper",
        f"{ORDER_DATE} AS order_date",
    )


def with_order_number(orders: DataFrame) -> DataFrame:
    """Number each shopper's orders, and add the shopper's cohort and lifetime type.

    To avoid sorting a hot key such as a reseller in a single task, orders are numbered within
    each day and then offset by the shopper's order count on earlier days.
    """
    daily_keys = [*SHOPPER_KEY, "order_date"]
    shopper_window = f"PARTITION BY {', '.join(SHOPPER_KEY)}"
    keyed_df = with_shopper(orders)
    daily_df = (
        keyed_df.groupBy(*daily_keys)
        .agg(*aliased_columns(orders="count(*)", subscribed=f"any({IS_SUBSCRIPTION})"))
        .selectExpr(
            *daily_keys,
            f"sum(orders) OVER ({shopper_window} ORDER BY order_date) - orders AS earlier_orders",
            f"{month_of(f'min(order_date) OVER ({shopper_window})')} AS cohort_date",
            f"{lifetime_type_expr(f'any(subscribed) OVER ({shopper_window})')} AS client_type_lifetime",
        )
    )
    daily_row_number = f"row_number() OVER ({shopper_window}, order_date ORDER BY ordered_at, order_id)"
    return keyed_df.join(daily_df, daily_keys).selectExpr(
        "* EXCEPT (earlier_orders)",
        f"int(earlier_orders + {daily_row_number}) AS customer_order_number",
    )
