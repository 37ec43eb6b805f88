"""Predict repeat purchases from a customer's first order."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.expressions import aliased_columns
from shopgrade.models import logistic
from shopgrade.operators.orders import IS_SUBSCRIPTION, ORDER_DATE, get_current_orders
from shopgrade.session import run_concurrently
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.workspace import materialize

log = logging.getLogger(__name__)

REPEAT_WITHIN_DAYS = 90
TEST_YEAR = 2024

# To avoid leakage, use only columns known at order time. Status and refunds arrive later.
_ORDER_COLUMNS = (
    "target_type",
    "marketing_channel",
    "order_revenue",
    "order_discount",
    "item_quantity",
)
_CATEGORICAL_COLUMNS = ("client_id", "channel")
_FEATURES = {
    "client": "client_id_lift",
    "channel": "channel_lift",
    "subscription": IS_SUBSCRIPTION,
    "discounted": "order_discount > 0",
    "free": "order_revenue = 0",
    "value": "log1p(greatest(order_revenue, 0))",
    "items": "log1p(greatest(item_quantity, 0))",
}


def repeat_purchase_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Predict the 90-day repeat purchase probability of customers acquired in the test year.

    Trains on customers acquired before that year. Publishes the model as ``repeat_model`` and two
    ``repeat_*_lifts`` tables, and its test-year metrics as ``repeat_model_quality``.
    """
    outputs = Outputs(spark, output_dir)
    first_orders = materialize(
        get_first_orders(Inputs(spark, input_dir).read("shop_orders"))
    )
    training = first_orders.filter(f"year({ORDER_DATE}) < {test_year}")

    def publish_lifts(column: str) -> None:
        outputs.publish(
            f"repeat_{column}_lifts",
            logistic.category_lifts(training, column, "repeated"),
        )

    run_concurrently(partial(publish_lifts, column) for column in _CATEGORICAL_COLUMNS)
    model = logistic.fit(_with_lift_features(training, outputs), _FEATURES, "repeated")
    outputs.publish("repeat_model", model)

    predictions = score_first_orders(
        first_orders.filter(f"year({ORDER_DATE}) = {test_year}"), outputs
    )
    report = outputs.publish(
        "repeat_model_quality", logistic.quality(predictions, "repeated")
    )
    log.info("repeat purchase model: %s", report.first())
    return predictions.selectExpr(
        "client_id",
        "customer_id",
        "ordered_at AS first_ordered_at",
        "repeated",
        "probability",
    )


def get_first_orders(order_versions: DataFrame) -> DataFrame:
    """Return each customer's first order, flagged ``repeated`` if they reordered within 90 days.

    Uses two min aggregations to avoid sorting each customer's orders.
    """
    customer_keys = ["client_id", "customer_id"]
    orders = get_current_orders(order_versions, "customer_id", *_ORDER_COLUMNS).dropna(
        subset="customer_id"
    )
    orders = materialize(orders)
    earliest = "min_by(struct(* EXCEPT (client_id, customer_id)), struct(ordered_at, order_id))"
    first_orders = (
        orders.groupBy(*customer_keys)
        .agg(*aliased_columns(first=earliest))
        .select(*customer_keys, "first.*")
    )
    second_orders = (
        orders.join(first_orders, "order_id", "left_anti")
        .groupBy(*customer_keys)
        .agg(*aliased_columns(second_at="min(ordered_at)"))
    )
    in_repeat_window = f"unix_micros(second_at) - unix_micros(ordered_at) <= {REPEAT_WITHIN_DAYS} * 86400e6"
    return first_orders.join(second_orders, customer_keys, "left").selectExpr(
        "* EXCEPT (second_at)",
        "coalesce(marketing_channel, '') AS channel",
        f"coalesce({in_repeat_window}, false) AS repeated",
    )


def score_first_orders(first_orders: DataFrame, outputs: Outputs) -> DataFrame:
    """Add the stored model's predicted ``probability`` to the output of ``get_first_orders``."""
    model = outputs.table("repeat_model").read()
    return logistic.with_probability(
        _with_lift_features(first_orders, outputs), _FEATURES, model
    )


def _with_lift_features(first_orders: DataFrame, outputs: Outputs) -> DataFrame:
    for column in _CATEGORICAL_COLUMNS:
        first_orders = first_orders.join(
            outputs.table(f"repeat_{column}_lifts").read(), column, "left"
        )
    return first_orders
