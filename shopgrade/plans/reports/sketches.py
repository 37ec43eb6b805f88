"""Reports built on mergeable sketches, whose size is bounded regardless of group size."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import safe_divide, sum_columns
from shopgrade.functions.dates import quarter_of
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.functions.grades import FAILING_GRADE, GRADE_POINTS
from shopgrade.operators.metrics import REVENUE_METRICS, get_required_sums
from shopgrade.operators.orders import ORDER_DATE, get_current_orders
from shopgrade.operators.tabs import BAND_TAB
from shopgrade.plans.reports.revenue import with_month
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.schemas import MONEY
from shopgrade.sources.workspace import materialize

GRAINS = ("week", "month", "quarter", "year")
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
CALIBRATED_METRICS = {
    name: REVENUE_METRICS[name]
    for name in ("order_revenue", "num_orders", "aov", "average_items_per_order")
}

# 2^14 registers give a standard error of 0.8% in a distinct count.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.1%.
_KLL_K = 4096
# Every amount is an integer when expressed in ten-thousandths of a currency unit.
_FIXED_POINT_SCALE = 10_000


def approx_distinct_purchasers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each client's distinct purchasers per week, month, quarter and year.

    Publishes ``purchaser_sketches``, one per client and day, for ``estimate_purchasers_between``.
    """
    orders = get_current_orders(
        Inputs(spark, input_dir).read("shop_orders"), "customer_id"
    )
    daily_sketches = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("client_id", *aliased_columns(order_date=ORDER_DATE))
        .agg(
            *aliased_columns(
                orders="count(*)", sketch=f"hll_sketch_agg(customer_id, {_HLL_BITS})"
            )
        )
    )
    sketches = Outputs(spark, output_dir).publish("purchaser_sketches", daily_sketches)
    period_structs = ", ".join(
        record(grain=f"'{grain}'", period_start=f"trunc(order_date, '{grain}')")
        for grain in GRAINS
    )
    by_period = sketches.selectExpr("*", f"inline(array({period_structs}))")
    return _estimate_purchasers(by_period, "client_id", "grain", "period_start")


def estimate_purchasers_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Merge daily sketches in an inclusive date range into orders and estimated purchasers per client."""
    sketches_in_range = sketches.filter(
        sketches.order_date.between(start_date, end_date)
    )
    return _estimate_purchasers(sketches_in_range, "client_id")


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate order value quantiles per client and quarter, and over all time (null quarter).

    Amounts are sketched as fixed-point integers, so every quantile equals an actual order value.
    """
    orders = get_current_orders(
        Inputs(spark, input_dir).read("shop_orders"), "order_revenue"
    )
    sketch = (
        f"kll_sketch_agg_bigint(bigint(order_revenue * {_FIXED_POINT_SCALE}), {_KLL_K})"
    )
    quantiles = {
        name: f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) / {_FIXED_POINT_SCALE}BD AS {MONEY})"
        for name, rank in ORDER_VALUE_QUANTILES.items()
    }
    return (
        orders.filter("order_revenue > 0")
        .groupBy("client_id", *aliased_columns(quarter=quarter_of(ORDER_DATE)))
        .agg(
            *aliased_columns(
                orders="count(*)", revenue="sum(order_revenue)", sketch=sketch
            )
        )
        .selectExpr("*", "explode(array(quarter, NULL)) AS quarter_start")
        .groupBy("client_id", "quarter_start")
        .agg(
            *aliased_columns(
                **sum_columns(["orders", "revenue"]),
                sketch=f"kll_merge_agg_bigint(sketch, {_KLL_K})",
            )
        )
        .select(
            "client_id",
            "quarter_start",
            "orders",
            *aliased_columns(aov=safe_divide("revenue", "orders"), **quantiles),
        )
    )


def approx_band_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose change bands that give each grade an equal share of all year-over-year changes.

    Publishes ``proposed_bands`` with the band tab's schema so it can be pasted into a workbook.
    """
    metric_structs = ", ".join(
        record(variable=f"'{name}'", value=metric.value())
        for name, metric in CALIBRATED_METRICS.items()
    )
    yoy_window = "OVER (PARTITION BY client_id, month(month_start), variable ORDER BY month_start)"
    prior_year_value = f"if(lag(month_start) {yoy_window} = add_months(month_start, -12), lag(value) {yoy_window}, 0)"
    grades = tuple(reversed(GRADE_POINTS))
    probabilities = ", ".join(
        f"{step}D / {len(grades)}" for step in range(1, len(grades))
    )
    bounds = f"percentile_approx({safe_divide('value - earlier', 'earlier')}, array({probabilities}))"
    proposed_bands = materialize(
        with_month(Inputs(spark, input_dir).read("revenue_facts"))
        .groupBy("client_id", "month_start")
        .agg(
            *aliased_columns(
                **sum_columns(get_required_sums(CALIBRATED_METRICS.values()))
            )
        )
        .selectExpr("client_id", "month_start", f"inline(array({metric_structs}))")
        .selectExpr("variable", "value", f"{prior_year_value} AS earlier")
        .filter("value > 0 AND earlier > 0")
        .groupBy("variable")
        .agg(*aliased_columns(observations="count(*)", bounds=bounds))
        .selectExpr("*", "posexplode(bounds) AS (position, low_interval)")
        .selectExpr(
            "variable",
            "position + 1 AS step",
            f"array{grades}[position + 1] AS grade",
            "observations",
            "low_interval",
        )
    )
    Outputs(spark, output_dir).publish("proposed_bands", _as_band_tab(proposed_bands))
    return proposed_bands


def _as_band_tab(proposed_bands: DataFrame) -> DataFrame:
    """Add the lowest band and deduplicate bounds, as a tab requires, keeping the best grade."""
    lowest_band = proposed_bands.filter("step = 1").selectExpr(
        "variable",
        "0 AS step",
        f"'{FAILING_GRADE}' AS grade",
        "double('-inf') AS low_interval",
    )
    next_lower_bound = (
        "lead(low_interval) OVER (PARTITION BY variable ORDER BY low_interval)"
    )
    return (
        lowest_band.unionByName(proposed_bands.drop("observations"))
        .groupBy("variable", "low_interval")
        .agg(*aliased_columns(grade="max_by(grade, step)"))
        .selectExpr(
            "variable", "grade", "low_interval AS low", f"{next_lower_bound} AS high"
        )
        .selectExpr(
            f"'{BAND_TAB}' AS tab",
            "variable AS column_name",
            "replace(string(low), 'Infinity', 'inf') AS low_interval",
            "coalesce(string(high), 'inf') AS high_interval",
            "grade",
        )
    )


def _estimate_purchasers(sketches: DataFrame, *keys: str) -> DataFrame:
    estimate = "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(orders))"
    return sketches.groupBy(*keys).agg(
        *aliased_columns(orders="sum(orders)", purchasers=estimate)
    )
