"""Cohort analysis reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import cast_money, safe_divide, total, sum_columns
from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.metrics import COHORT_SUMS
from shopgrade.sources.inputs import Inputs

PROJECTED_MONTHS = 24

_COHORT_KEY = ("client_id", "cohort_date")
_COHORT_WINDOW = "PARTITION BY client_id, cohort_date"


def cohort_value_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each cohort's cumulative revenue and value per customer by month.

    Each curve extends to the client's latest activity month and includes months without orders.
    """
    latest_month = (
        f"max({month_number('cohort_date')} + age) OVER (PARTITION BY client_id)"
    )
    age_window = f"OVER ({_COHORT_WINDOW} ORDER BY age)"
    age_intervals = _aggregate_by_cohort_age(
        Inputs(spark, input_dir).read("cohort_monthly")
    ).selectExpr(
        *_COHORT_KEY,
        "age AS step_age",
        "clients_of_cohort",
        f"{latest_month} - {month_number('cohort_date')} AS final_age",
        f"if(row_number() {age_window} = 1, 0, age) AS from_age",
        f"lead(age) {age_window} - 1 AS to_age",
        f"sum(first_orders) OVER ({_COHORT_WINDOW}) AS cohort_size",
        f"sum(revenue) {age_window} AS revenue",
        f"sum(marketing_spend) {age_window} AS spend",
    )
    return (
        age_intervals.filter("cohort_size > 0")
        .selectExpr(
            "*", "explode(sequence(from_age, coalesce(to_age, final_age))) AS age"
        )
        .selectExpr(
            *_COHORT_KEY,
            "age",
            "cohort_size",
            "if(age = step_age, clients_of_cohort, 0) AS orders",
            f"{cast_money('if(age < step_age, 0, revenue)')} AS cumulative_revenue",
            f"{cast_money('if(age < step_age, 0, spend)')} AS cumulative_spend",
        )
        .selectExpr(
            "*",
            f"{safe_divide('cumulative_revenue', 'cohort_size')} AS ltr",
            f"{safe_divide('cumulative_revenue - cumulative_spend', 'cohort_size')} AS ltv",
        )
    )


def cohort_triangle_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project recent cohorts' revenue to 24 months from the growth of the client's older cohorts.

    Uses the chain-ladder method, with one growth factor per client and age.
    """
    age_window = f"OVER ({_COHORT_WINDOW} ORDER BY age)"
    observed_curves = cohort_value_curves(spark, input_dir).filter(
        f"age <= {PROJECTED_MONTHS}"
    )
    extended_curves = observed_curves.selectExpr(
        *_COHORT_KEY,
        "cohort_size",
        "age AS known_age",
        "cumulative_revenue AS known",
        f"lag(cumulative_revenue) {age_window} AS known_before",
        f"coalesce(lead(age) {age_window} - 1, {PROJECTED_MONTHS}) AS to_age",
    ).selectExpr("*", "explode(sequence(known_age, to_age)) AS age")
    current_total, previous_total = (
        f"sum(if(age = known_age, {column}, NULL)) OVER (PARTITION BY client_id, age)"
        for column in ("known", "known_before")
    )
    factor = f"if(age > known_age AND {previous_total} > 0, {safe_divide(current_total, previous_total)}, 1D)"
    cumulative_growth = F.product("factor").over(
        Window.partitionBy(*_COHORT_KEY).orderBy("age")
    )
    return (
        extended_curves.selectExpr("*", f"{factor} AS factor")
        .withColumn("growth", cumulative_growth)
        .selectExpr(
            *_COHORT_KEY,
            "age",
            "age = known_age AS observed",
            "double(known) * growth AS cumulative_revenue",
            f"{safe_divide('double(known) * growth', 'cohort_size')} AS ltr",
        )
    )


def cohort_payback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ages at which cumulative revenue covers 1x and 3x ad spend, by cohort and buyer type."""
    group_key = [*_COHORT_KEY, "client_type_lifetime"]
    group_partition = f"PARTITION BY {', '.join(group_key)}"
    return (
        _aggregate_by_cohort_age(
            Inputs(spark, input_dir).read("cohort_monthly"), "client_type_lifetime"
        )
        .selectExpr(
            "*",
            f"sum(revenue) OVER ({group_partition} ORDER BY age) AS earned",
            f"sum(marketing_spend) OVER ({group_partition}) AS spent",
        )
        .filter("spent > 0")
        .groupBy(*group_key)
        .agg(
            *aliased_columns(
                cohort_size="sum(first_orders)",
                marketing_spend=cast_money("max(spent)"),
                cost_per_customer=safe_divide("max(spent)", "sum(first_orders)"),
                payback_age="min(age) FILTER (WHERE earned >= spent)",
                triple_age="min(age) FILTER (WHERE earned >= 3 * spent)",
            )
        )
    )


def repeat_order_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the customers in each cohort who reach each order number, with conversion rates."""
    order_number = "customer_order_number"
    funnel_steps = (
        Inputs(spark, input_dir)
        .read("cohort_monthly")
        .filter(f"cohort_date IS NOT NULL AND {order_number} >= 1")
        .groupBy(*_COHORT_KEY, order_number)
        .agg(*aliased_columns(customers=total("clients_of_cohort")))
    )
    step_window = f"OVER ({_COHORT_WINDOW} ORDER BY {order_number})"
    first_step_count = f"sum(if({order_number} = 1, customers, 0)) {step_window}"
    previous_step_count = f"if(lag({order_number}) {step_window} = {order_number} - 1, lag(customers) {step_window}, 0)"
    return funnel_steps.selectExpr(
        "*",
        f"{safe_divide('customers', first_step_count)} AS reach_rate",
        f"if({order_number} = 1, NULL, {safe_divide('customers', previous_step_count)}) AS step_rate",
    )


def _aggregate_by_cohort_age(facts: DataFrame, *keys: str) -> DataFrame:
    """Sum measures by cohort and age in months, bounding a client's row count by its date range."""
    age = f"{month_number('activity_month')} - {month_number('cohort_date')}"
    measures = sum_columns(["clients_of_cohort", "revenue", "marketing_spend"])
    return (
        facts.selectExpr("*", f"{age} AS age")
        .filter("age >= 0")
        .groupBy(*_COHORT_KEY, *keys, "age")
        .agg(
            *aliased_columns(first_orders=total(COHORT_SUMS["cohort_size"]), **measures)
        )
    )
