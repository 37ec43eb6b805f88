"""Advertising models: MER confidence intervals, spend elasticity, media mix and budget allocation.

Every model is fitted per client on daily aggregates, so the date range bounds the data per task.
"""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions import kernels
from shopgrade.functions.arithmetic import safe_divide, sum_columns
from shopgrade.functions.dates import quarter_of
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.marketing import DAILY_KEY, MIN_SPEND_SHARE
from shopgrade.operators.skew import with_group_aggregates
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.workspace import materialize

MIN_DAYS = 30

_INTERVALS_SCHEMA = "client_id string, quarter_start date, days int, mer double, mer_low double, mer_high double"
_EFFECTS_SCHEMA = (
    "client_id string, marketing_channel string, intercept double, coefficient double,"
    " attributed_customers double, current_spend double, current_customers double"
)


def mer_confidence_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each client's quarterly MER (revenue / ad spend)."""
    daily_struct = (
        "struct(double(order_revenue) AS revenue, double(marketing_spend) AS spend)"
    )
    return (
        _aggregate_daily(Inputs(spark, input_dir), "order_revenue", "marketing_spend")
        .where("marketing_spend > 0")
        .groupBy("client_id", *aliased_columns(quarter_start=quarter_of("order_date")))
        .agg(
            *aliased_columns(
                days="int(count(*))",
                mer=safe_divide("sum(order_revenue)", "sum(marketing_spend)"),
                sample=f"sort_array(collect_list({daily_struct}))",
            )
        )
        .where(f"days >= {MIN_DAYS}")
        .selectExpr("* EXCEPT (sample)", "sample.revenue", "sample.spend")
        .mapInPandas(kernels.bootstrap_ratios, _INTERVALS_SCHEMA)
    )


def spend_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each client's elasticity of new customers to ad spend with a log-log regression."""
    measures = ("new_customers", "marketing_spend")
    regression_args = "ln(new_customers), ln(marketing_spend)"
    has_variance = " AND ".join(f"min({name}) < max({name})" for name in measures)
    return (
        _aggregate_daily(Inputs(spark, input_dir), *measures)
        .where("new_customers > 0 AND marketing_spend > 0")
        .groupBy("client_id")
        .agg(
            *aliased_columns(
                days="count(*)",
                elasticity=f"regr_slope({regression_args})",
                intercept=f"regr_intercept({regression_args})",
                r_squared=f"regr_r2({regression_args})",
                varies=has_variance,
            )
        )
        .where(f"days >= {MIN_DAYS} AND varies")
        .drop("varies")
    )


def media_mix_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each client's new customers to its material channels, with diminishing returns."""
    by_client = _channel_days(Inputs(spark, input_dir)).groupBy("client_id")
    effects = by_client.applyInPandas(kernels.channel_effects, _EFFECTS_SCHEMA)
    return effects.drop("current_spend", "current_customers")


def budget_reallocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend how to reallocate each client's latest 91 days of ad spend across its channels.

    Total spend is unchanged. The allocation maximizes new customers under the media mix model, but
    keeps each channel between half and double its current spend, because the model extrapolates
    poorly beyond observed spend. Negative channel effects are treated as zero.
    """
    by_client = _channel_days(Inputs(spark, input_dir)).groupBy("client_id")
    return by_client.applyInPandas(
        kernels.best_budget, f"{_EFFECTS_SCHEMA}, scale double"
    ).selectExpr(
        "client_id",
        "marketing_channel",
        "current_spend",
        "current_spend * scale AS recommended_spend",
        "scale - 1 AS spend_change",
        "current_customers",
        "current_customers * sqrt(scale) AS expected_customers",
    )


def _aggregate_daily(inputs: Inputs, *measures: str) -> DataFrame:
    facts = inputs.read("marketing_facts").where("order_date IS NOT NULL")
    return facts.groupBy(*DAILY_KEY).agg(*aliased_columns(**sum_columns(measures)))


def _channel_days(inputs: Inputs) -> DataFrame:
    """Return one row per client, day and material channel; days without one get a null channel.

    Spend is aggregated per channel and joined back on the channel key, which avoids skew from
    clients with many distinct channels.
    """
    client_window = "OVER (PARTITION BY client_id)"
    daily_customers = materialize(
        _aggregate_daily(inputs, "new_customers")
        .selectExpr(
            "*",
            f"count(*) {client_window} AS days",
            f"datediff(max(order_date) {client_window}, order_date) AS days_ago",
        )
        .where(f"days >= {MIN_DAYS}")
    )
    daily_spend = materialize(
        inputs.read("channel_spend")
        .where("marketing_channel IS NOT NULL")
        .groupBy(*DAILY_KEY, "marketing_channel")
        .agg(*aliased_columns(**sum_columns(["marketing_spend"])))
        .join(daily_customers, list(DAILY_KEY), "left_semi")
    )
    channel_key = ["client_id", "marketing_channel"]
    channel_totals = daily_spend.groupBy(*channel_key).agg(
        *aliased_columns(own="sum(marketing_spend)")
    )
    shares = with_group_aggregates(
        channel_totals, channel_key[:1], channel_key[1], everything=("sum", "own")
    )
    material_channels = shares.where(
        f"everything > 0 AND own >= everything * {MIN_SPEND_SHARE}"
    )
    return daily_customers.join(
        daily_spend.join(material_channels, channel_key, "left_semi"),
        list(DAILY_KEY),
        "left",
    ).selectExpr(
        "client_id",
        "days_ago",
        "new_customers",
        "marketing_channel",
        "double(greatest(marketing_spend, 0)) AS spend",
    )
