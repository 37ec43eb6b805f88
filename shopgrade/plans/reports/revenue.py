"""Revenue and margin reports."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import (
    zero_if_negligible,
    cast_money,
    safe_divide,
    relative_change,
    total,
    sum_columns,
)
from shopgrade.functions.dates import month_of
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.operators.ledger import PrefixSumTable
from shopgrade.operators.metrics import REVENUE_METRICS
from shopgrade.operators.postings import sum_counters, encode_measures
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.schemas import SEGMENT

# Anomaly detection compares each day with the same weekday in the preceding weeks.
HISTORY_WEEKS, FEWEST_HISTORY_DAYS = 12, 6
ANOMALY_THRESHOLD = 5

_NEGLIGIBLE_EFFECT = 1e-6


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Return total ``revenue`` per client and day, omitting days without rows."""
    by_day = facts.filter("order_date IS NOT NULL").groupBy("client_id", "order_date")
    return by_day.agg(*aliased_columns(revenue=total("order_revenue")))


def with_month(facts: DataFrame) -> DataFrame:
    """Add ``month_start`` to a daily feed, dropping rows with a null ``order_date``."""
    dated_facts = facts.filter("order_date IS NOT NULL")
    return dated_facts.selectExpr("*", f"{month_of('order_date')} AS month_start")


def daily_to_date_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute month-, quarter- and year-to-date revenue per trading day, with prior-year values."""
    facts = (
        Inputs(spark, input_dir).read("revenue_facts").filter("order_date IS NOT NULL")
    )
    key = ["client_id", "order_date"]
    prefix_sums = PrefixSumTable.build(
        sum_counters(encode_measures(facts, key, ["order_revenue"]), *key)
    )
    to_date_sums = {
        f"{name}{suffix}": prefix_sums.sum_between(
            "order_revenue", f"trunc({end_date}, '{unit}')", end_date
        )
        for suffix, end_date in (
            ("", "order_date"),
            ("_py", "add_months(order_date, -12)"),
        )
        for name, unit in (("mtd", "month"), ("qtd", "quarter"), ("ytd", "year"))
    }
    return (
        prefix_sums.days()
        .select(*key, *aliased_columns(**to_date_sums))
        .selectExpr("*", f"{relative_change('ytd', 'ytd_py')} AS ytd_change")
    )


def revenue_cube(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly ``revenue_cube`` over country, product line and segment.

    ``rolled_up`` is a bitmask of the aggregated dimensions: country 4, product line 2, segment 1.
    """
    month_key = ["client_id", "month_start"]
    dimensions = ["country", "product_line", "segment"]
    measures = [
        "order_revenue",
        "order_discount",
        "num_orders",
        "num_orders_with_revenue",
    ]
    grouping_sets = [
        [*month_key, *(name for bit, name in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(2 ** len(dimensions))
    ]
    facts = with_month(Inputs(spark, input_dir).read("revenue_facts"))
    # Pre-aggregate to the finest grain to avoid expanding the raw facts eightfold.
    finest_grain = facts.selectExpr("*", f"{SEGMENT} AS segment").groupBy(
        *month_key, *dimensions
    )
    cube = (
        finest_grain.agg(*aliased_columns(**sum_columns(measures)))
        .groupingSets(grouping_sets, *month_key, *dimensions)
        .agg(*aliased_columns(rolled_up="int(grouping_id())", **sum_columns(measures)))
        .selectExpr(
            *month_key,
            "rolled_up",
            *dimensions,
            f"{cast_money('order_revenue')} AS order_revenue",
            "num_orders",
            *(
                f"{REVENUE_METRICS[name].value()} AS {name}"
                for name in ("aov", "discount_rate")
            ),
        )
    )
    return Outputs(spark, output_dir).table("revenue_cube", "month_start").replace(cube)


def revenue_change_decomposition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose monthly year-over-year revenue change into volume, order value and range effects.

    The range effect comes from product lines that sold in only one of the two months.
    """
    product_line_key = ["client_id", "month_start", "product_line"]
    measures = ["revenue", "orders", "revenue_py", "orders_py"]
    current_row = record(month_start="month_start", is_now="true")
    baseline_row = record(month_start="add_months(month_start, 12)", is_now="false")
    sold_in_both_periods = "orders > 0 AND orders_py > 0"
    revenue_at_prior_aov = safe_divide("orders * double(revenue_py)", "orders_py")
    volume_effect = safe_divide(
        "(orders - orders_py) * double(revenue_py)", "orders_py"
    )
    period_flags = aliased_columns(
        has_now="any(has_now)", has_earlier="any(has_earlier)"
    )
    return (
        with_month(Inputs(spark, input_dir).read("revenue_facts"))
        .groupBy(*product_line_key)
        .agg(
            *aliased_columns(
                sold=total("order_revenue"), placed=total("num_orders_with_revenue")
            )
        )
        .selectExpr(
            "* EXCEPT (month_start)", f"inline(array({current_row}, {baseline_row}))"
        )
        .select(
            *product_line_key,
            *aliased_columns(has_now="is_now", has_earlier="NOT is_now"),
            *aliased_columns(
                revenue="if(is_now, sold, 0)", revenue_py="if(is_now, 0, sold)"
            ),
            *aliased_columns(
                orders="if(is_now, placed, 0)", orders_py="if(is_now, 0, placed)"
            ),
        )
        .groupBy(*product_line_key)
        .agg(*period_flags, *aliased_columns(**sum_columns(measures)))
        .groupBy("client_id", "month_start")
        .agg(
            *period_flags,
            *aliased_columns(
                volume=total(f"if({sold_in_both_periods}, {volume_effect}, 0)"),
                value=total(
                    f"if({sold_in_both_periods}, double(revenue) - {revenue_at_prior_aov}, 0)"
                ),
                range_effect=cast_money(
                    total(f"if({sold_in_both_periods}, 0, revenue - revenue_py)")
                ),
                revenue=cast_money("sum(revenue)"),
                revenue_py=cast_money("sum(revenue_py)"),
            ),
        )
        .filter("has_now AND has_earlier")
        .selectExpr(
            "client_id",
            "month_start",
            "revenue",
            "revenue_py",
            f"{zero_if_negligible('volume', _NEGLIGIBLE_EFFECT)} AS volume_effect",
            f"{zero_if_negligible('value', _NEGLIGIBLE_EFFECT)} AS value_effect",
            "range_effect",
        )
    )


def contribution_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each product line's monthly margin after refunds, costs and ad spend.

    The margin is null if all of its sales have null costs, because unknown costs are not zero.
    """
    inputs = Inputs(spark, input_dir)
    product_line_key = ["client_id", "month_start", "product_line"]
    revenue_columns = ["order_revenue", "order_shipping_price", "order_refund"]
    sales = with_month(inputs.read("revenue_facts")).selectExpr(
        *product_line_key, *revenue_columns, "total_costs", "true AS is_sale"
    )
    ad_spend = with_month(inputs.read("marketing_facts")).select(
        *product_line_key, "marketing_spend"
    )
    costs = "if(any(is_sale), sum(total_costs), 0)"
    return (
        union_by_name([sales, ad_spend])
        .groupBy(*product_line_key)
        .agg(
            *aliased_columns(
                **sum_columns([*revenue_columns, "marketing_spend"]), total_costs=costs
            )
        )
        .selectExpr(
            *product_line_key,
            f"{cast_money('order_revenue + order_shipping_price - order_refund')} AS net_revenue",
            "total_costs",
            "marketing_spend",
        )
        .selectExpr(
            "*",
            f"{cast_money('net_revenue - total_costs - marketing_spend')} AS margin",
        )
        .selectExpr(
            "*",
            f"if(margin IS NULL, NULL, {safe_divide('margin', 'net_revenue')}) margin_rate",
        )
    )


def revenue_anomaly_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days with revenue over five median absolute deviations from the client's weekday median."""
    weekday_window = f"""PARTITION BY client_id, weekday(order_date) ORDER BY unix_date(order_date)
                       RANGE BETWEEN {7 * HISTORY_WEEKS} PRECEDING AND 7 PRECEDING"""
    absolute_deviations = (
        "sort_array(transform(history, earlier -> abs(earlier - typical)))"
    )
    return (
        daily_revenue(Inputs(spark, input_dir).read("revenue_facts"))
        .selectExpr("*", f"collect_list(revenue) OVER ({weekday_window}) AS history")
        .filter(f"size(history) >= {FEWEST_HISTORY_DAYS}")
        # Explode a one-element array to evaluate it once; a plain alias is recomputed at each use.
        .selectExpr("*", f"explode({_median_expr('sort_array(history)')}) AS typical")
        .selectExpr("*", f"explode({_median_expr(absolute_deviations)}) AS spread")
        .filter(f"spread > 0 AND abs(revenue - typical) > {ANOMALY_THRESHOLD} * spread")
        .selectExpr(
            "client_id",
            "order_date",
            "revenue",
            "size(history) AS history_days",
            "double(typical) AS typical",
            "double(spread) AS spread",
            f"{safe_divide('revenue - typical', 'spread')} AS deviation",
        )
    )


def _median_expr(sorted_array: str) -> str:
    """Return SQL for a one-element array holding the exact median of a sorted decimal array."""
    median = "(v[int((size(v) - 1) / 2)] + v[int(size(v) / 2)]) * 0.5"
    return f"transform(array({sorted_array}), v -> CAST({median} AS DECIMAL(32, 6)))"
