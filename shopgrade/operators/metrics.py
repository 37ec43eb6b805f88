"""Metric definitions available to workbooks, and their period-over-period comparison."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopgrade.functions.arithmetic import safe_divide, relative_change
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.operators.postings import FIXED_POINT_SCALE
from shopgrade.sources.schemas import MEASURES


class Metric(NamedTuple):
    """A sum or a ratio of sums. Names in braces are placeholders for sums over a date range."""

    numerator: str
    denominator: str = ""

    @property
    def sums(self) -> set[str]:
        """The names of the sums that the metric depends on."""
        fields = Formatter().parse(self.numerator + self.denominator)
        return {name for _, name, _, _ in fields if name}

    def value(self, sum_expr: Callable[[str], str] = str, scale: int = 1) -> str:
        """Return SQL for the metric as a double. ``sum_expr`` builds each sum, in 1/scale units."""
        sums = {name: sum_expr(name) for name in self.sums}
        numerator, denominator = (
            f"double({template.format(**sums)}) / {scale}" for template in self
        )
        return safe_divide(numerator, denominator) if self.denominator else numerator


def build_additive_metrics(measures: Iterable[str]) -> dict[str, Metric]:
    """Build a simple sum metric for each measure."""
    return {name: Metric(f"{{{name}}}") for name in measures}


REVENUE_METRICS = build_additive_metrics(MEASURES["revenue_facts"]) | {
    "aov": Metric("{order_revenue}", "{num_orders_with_revenue}"),
    "average_items_per_order": Metric(
        "{item_quantity_with_revenue}", "{num_orders_with_revenue}"
    ),
    "discount_rate": Metric("{order_discount}", "{order_discount} + {order_revenue}"),
    "no_charge_ratio": Metric(
        "{item_quantity} - {item_quantity_with_revenue}", "{item_quantity}"
    ),
}

# roas counts only revenue from new customers, and cpm is the cost of a single impression.
MARKETING_METRICS = build_additive_metrics(
    MEASURES["marketing_facts"] + MEASURES["traffic_daily"]
) | {
    "mer": Metric("{order_revenue}", "{marketing_spend}"),
    "cpa": Metric("{marketing_spend}", "{new_customers}"),
    "marketing_spend_ratio": Metric("{marketing_spend}", "{order_revenue}"),
    "roas": Metric("{new_customers_revenue}", "{marketing_spend}"),
    "cvr": Metric("{total_purchasers}", "{visits}"),
    "cpm": Metric("{marketing_spend}", "{marketing_impressions}"),
    "cpc": Metric("{marketing_spend}", "{marketing_clicks}"),
    "cts": Metric("{new_customers_subscribers}", "{new_customers}"),
}

_FIRST_ORDER_FILTER_PREFIX = "customer_order_number = 1 AND client_type_lifetime ="

# A cohort_monthly row's contribution to each sum used by the cohort metrics.
COHORT_SUMS = {name: name for name in MEASURES["cohort_monthly"]} | {
    "cohort_size": "if(customer_order_number = 1, clients_of_cohort, 0)",
    "subscribers": f"if({_FIRST_ORDER_FILTER_PREFIX} 'Subscriber', clients_of_cohort, 0)",
    "one_off": f"if({_FIRST_ORDER_FILTER_PREFIX} 'One-Off', clients_of_cohort, 0)",
    "second_orders": "if(customer_order_number = 2, clients_of_cohort, 0)",
    "supplemental_orders": "if(customer_order_number > 1, clients_of_cohort, 0)",
    "initial_revenue": "if(customer_order_number = 1, revenue, 0)",
    "supplemental_revenue": "if(customer_order_number > 1, revenue, 0)",
}

COHORT_METRICS = build_additive_metrics(MEASURES["cohort_monthly"]) | {
    "cohort_size": Metric("{cohort_size}"),
    "cohort_subscribers": Metric("{subscribers}"),
    "cohort_one_off": Metric("{one_off}"),
    "cohort_initial_revenue": Metric("{initial_revenue}"),
    "cohort_supplemental_revenue": Metric("{supplemental_revenue}"),
    "cohort_total_supplemental_orders": Metric("{supplemental_orders}"),
    "cohort_total_marketing_spend": Metric("{marketing_spend}"),
    "cohort_ltr": Metric("{revenue}", "{cohort_size}"),
    "cohort_ltv": Metric("{revenue} - {marketing_spend}", "{cohort_size}"),
    "cohort_total_AOV": Metric("{revenue}", "{clients_of_cohort}"),
    "cohort_supp_AOV": Metric("{supplemental_revenue}", "{supplemental_orders}"),
    "cohort_repur_rate": Metric("{second_orders}", "{cohort_size}"),
}

METRICS = {
    "revenue": REVENUE_METRICS,
    "marketing": MARKETING_METRICS,
    "cohort": COHORT_METRICS,
}
SCORECARDS = tuple(METRICS)

SIDES = ("current", "comparison")

# Maps (side, measure) to SQL for the measure's fixed-point sum over that side of a window.
ScaledSumExpr = Callable[[str, str], str]


def get_required_sums(metrics: Iterable[Metric]) -> list[str]:
    """Return the sums that the metrics depend on, so scans can prune the other measure columns."""
    return sorted({name for metric in metrics for name in metric.sums})


def compare_metrics(
    periods: DataFrame, metrics: Mapping[str, Metric], scaled_sum_expr: ScaledSumExpr
) -> DataFrame:
    """Unpivot each period into one row per metric, with its value in both ranges and the change.

    ``metric_no`` is the metric's index, used to look up its weight and bands.
    """
    if not metrics:
        periods, metrics = periods.limit(0), {"none": Metric("0")}
    metric_exprs = {
        name: record(
            metric_no=str(index),
            currentvalue=metric.value(
                partial(scaled_sum_expr, "current"), FIXED_POINT_SCALE
            ),
            comparison_value=metric.value(
                partial(scaled_sum_expr, "comparison"), FIXED_POINT_SCALE
            ),
        )
        for index, (name, metric) in enumerate(metrics.items())
    }
    # With unpivot, codegen emits one method per formula. Exploding an array would put them all in
    # a single method, too large for the JVM to JIT-compile.
    unpivoted_df = periods.unpivot(
        periods.columns, aliased_columns(**metric_exprs), "variable", "metric"
    )
    return with_change(unpivoted_df.selectExpr("* EXCEPT (metric)", "metric.*"))


def side_column(side: str, measure: str) -> str:
    """Return the column name of a precomputed sum. Implements ``ScaledSumExpr``."""
    return f"{side}_{measure}"


def with_change(df: DataFrame) -> DataFrame:
    """Add the relative change from ``comparison_value`` to ``currentvalue``."""
    change_expr = relative_change("currentvalue", "comparison_value")
    return df.selectExpr("*", f"{change_expr} AS change")
