"""Jobs that build the scorecards' fact tables from order-level data."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import total, sum_columns
from shopgrade.functions.dates import month_of
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.components import connected_components
from shopgrade.operators.orders import (
    ORDER_MONTH,
    SHOPPER_KEY,
    get_current_orders,
    with_order_number,
    with_shopper,
)
from shopgrade.operators.skew import with_group_aggregates
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.workspace import materialize

_ORDER_MEASURES = (
    "order_revenue",
    "order_discount",
    "order_refund",
    "item_quantity",
    "item_quantity_with_revenue",
)


def orders_to_revenue_daily(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``revenue_from_orders``: daily sales, with each shopper's first order as 'New'."""
    versions_df = Inputs(spark, input_dir).read("shop_orders")
    orders_df = with_shopper(
        get_current_orders(versions_df, "customer_id", "target_type", *_ORDER_MEASURES)
    )
    first_orders_df = (
        orders_df.groupBy(*SHOPPER_KEY)
        .agg(
            *aliased_columns(order_id="min_by(order_id, struct(ordered_at, order_id))")
        )
        .selectExpr("order_id", "'New' AS customer_type")
    )
    daily_df = (
        orders_df.join(first_orders_df, "order_id", "left")
        .fillna("Returning", ["customer_type"])
        .groupBy("client_id", "order_date", "customer_type", "target_type")
        .agg(
            *aliased_columns(
                **sum_columns(_ORDER_MEASURES),
                num_orders="count(*)",
                num_orders_with_revenue="count_if(order_revenue > 0)",
            )
        )
    )
    return Outputs(spark, output_dir).publish("revenue_from_orders", daily_df)


def orders_to_cohort_monthly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``cohorts_from_orders``: orders by cohort month, activity month and order number."""
    versions_df = Inputs(spark, input_dir).read("shop_orders")
    cohorts_df = (
        with_order_number(
            get_current_orders(
                versions_df, "customer_id", "target_type", "order_revenue"
            )
        )
        .groupBy(
            "client_id",
            "cohort_date",
            *aliased_columns(activity_month=month_of("order_date")),
            "customer_order_number",
            "client_type_lifetime",
        )
        .agg(
            *aliased_columns(
                clients_of_cohort="count(*)", revenue=total("order_revenue")
            )
        )
    )
    return Outputs(spark, output_dir).publish("cohorts_from_orders", cohorts_df)


def shopper_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link a shopper's orders across accounts, addresses and guest checkouts."""
    versions_df = Inputs(spark, input_dir).read("shop_orders")
    return resolve_shopper_identities(
        get_current_orders(versions_df, "customer_id", "contact_hash")
    )


def resolve_shopper_identities(orders_df: DataFrame) -> DataFrame:
    """Assign each order a shopper using connected components over shared accounts and addresses.

    Orders with the same account and address form one *identity*, keyed by its minimum order ID.
    Each identity is linked only to the minimum identity of its account and of its address, so the
    graph has at most two edges per identity, regardless of how many share an address.
    """
    keyed_df = orders_df.select(
        "order_id",
        *aliased_columns(
            order_month=ORDER_MONTH,
            identity="struct(client_id, customer_id, nullif(contact_hash, '') AS address)",
        ),
    )
    is_anonymous = "identity.customer_id IS NULL AND identity.address IS NULL"
    nodes_df = materialize(
        with_group_aggregates(
            keyed_df, ["identity"], "order_id", least=("min", "order_id")
        ).selectExpr(
            "order_id",
            "order_month",
            "identity.*",
            f"if({is_anonymous}, order_id, least) AS node",
        )
    )
    identities_df = nodes_df.filter("order_id = node")
    edges_df = union_by_name(
        _build_identity_edges(identities_df, match_col)
        for match_col in ("customer_id", "address")
    )
    resolved_df = nodes_df.join(
        connected_components(edges_df), "node", "left"
    ).selectExpr(
        "order_id",
        "client_id",
        "order_month",
        "coalesce(component, node) AS shopper_id",
    )
    aggregates = {"shopper_orders": ("sum", "1"), "cohort_date": ("min", "order_month")}
    shoppers_df = with_group_aggregates(
        resolved_df, ["shopper_id"], "order_id", **aggregates
    )
    return shoppers_df.select("order_id", "client_id", "shopper_id", *aggregates)


def _build_identity_edges(identities_df: DataFrame, match_col: str) -> DataFrame:
    matchable_df = identities_df.select("node", "client_id", match_col).dropna()
    edges_df = with_group_aggregates(
        matchable_df, ["client_id", match_col], "node", neighbour=("min", "node")
    )
    return edges_df.drop(match_col)
