"""Subscriber growth and churn per client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import cast_money, safe_divide, total
from shopgrade.functions.dates import month_of
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.orders import IS_SUBSCRIPTION, ORDER_DATE, get_current_orders
from shopgrade.sources.inputs import Inputs

# A subscriber is active in a month given a subscription order within this many days up to month end.
ACTIVE_DAYS = 45


def subscriber_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each client's active, new, reactivated and churned subscribers by month.

    A subscriber's recurring revenue comes from their latest subscription order. A month is only
    reported once the order feed covers its last day.
    """
    order_versions = Inputs(spark, input_dir).read("shop_orders")
    max_order_date = order_versions.selectExpr(f"max({ORDER_DATE})").scalar()
    orders = get_current_orders(
        order_versions, "customer_id", "target_type", "order_revenue"
    )
    return (
        compute_monthly_subscriber_states(orders)
        .filter(F.last_day("month_start") <= max_order_date)
        .groupBy("client_id", "month_start")
        .agg(
            *aliased_columns(
                active="count_if(state != 'lost')",
                started="count_if(state = 'started')",
                returned="count_if(state = 'returned')",
                lost="count_if(state = 'lost')",
                churn_rate=safe_divide(
                    "count_if(state = 'lost')", "count_if(state IN ('lost', 'kept'))"
                ),
                recurring_revenue=cast_money(
                    total("if(state != 'lost', order_revenue, 0)")
                ),
                lost_revenue=cast_money(total("if(state = 'lost', order_revenue, 0)")),
            )
        )
    )


def compute_monthly_subscriber_states(orders: DataFrame) -> DataFrame:
    """Return each subscriber's ``state`` per month: 'started', 'kept', 'returned' or 'lost'.

    Orders are first reduced to the latest per subscriber and month, avoiding skew from resellers.
    That order is then forward-filled until the next order or until the subscription lapses.
    """
    subscriber_window = "OVER (PARTITION BY client_id, customer_id ORDER BY month)"
    latest_order = f"max_by(struct({ORDER_DATE} AS day, order_revenue), struct(ordered_at, order_id))"
    return (
        orders.filter(f"{IS_SUBSCRIPTION} AND customer_id IS NOT NULL")
        .groupBy(
            "client_id", "customer_id", *aliased_columns(month=month_of(ORDER_DATE))
        )
        .agg(*aliased_columns(latest=latest_order))
        .selectExpr(
            "*", f"{month_of(f'date_add(latest.day, {ACTIVE_DAYS})')} AS lapses"
        )
        .selectExpr(
            "*",
            f"lag(lapses) {subscriber_window} AS earlier_lapses",
            f"least(lapses, add_months(lead(month) {subscriber_window}, -1)) AS last_month",
        )
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(last_month, month)))) AS age"
        )
        .selectExpr(
            "client_id",
            "customer_id",
            "add_months(month, age) AS month_start",
            "latest.order_revenue",
            """CASE WHEN add_months(month, age) = lapses THEN 'lost'
                    WHEN age = 0 AND earlier_lapses IS NULL THEN 'started'
                    WHEN age = 0 AND earlier_lapses < month THEN 'returned'
                    ELSE 'kept' END AS state""",
        )
    )
