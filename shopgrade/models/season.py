"""Decompose revenue into market-wide seasonality and per-client levels."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import safe_divide
from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import nested_literal, aliased_columns
from shopgrade.plans.reports.revenue import with_month
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.workspace import materialize

# The fit converges when every month's mean log residual is within this tolerance.
_CONVERGENCE_TOLERANCE = 1e-11


def market_season_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit daily revenue = client level x monthly market index by least squares in log space.

    Simple monthly averages would shift whenever a large client joins or leaves. Instead, client
    fixed effects are eliminated in Spark and the monthly effects are solved by conjugate gradients,
    with one aggregation per iteration. Only per-month vectors are collected to the driver.
    """
    trading_days = "bit_count(bit_or(shiftleft(1L, day(order_date))))"
    monthly = materialize(
        with_month(Inputs(spark, input_dir).read("revenue_facts"))
        .groupBy("client_id", "month_start")
        .agg(
            *aliased_columns(
                daily_revenue=safe_divide("sum(order_revenue)", trading_days)
            )
        )
        .filter("daily_revenue > 0")
    )
    month = F.expr(month_number("month_start"))
    first_month, last_month = monthly.agg(F.min(month), F.max(month)).fillna(0).first()
    seasonal_index = np.exp(
        _fit_log_seasonal_index(
            monthly, month - first_month, last_month - first_month + 1
        )
    )
    level = "exp(avg(ln(daily_revenue / market_index)) OVER (PARTITION BY client_id))"
    return (
        monthly.withColumn(
            "market_index",
            nested_literal(seasonal_index.tolist(), "array<double>")[
                month - first_month
            ],
        )
        .selectExpr(
            "* EXCEPT (market_index)", f"{level} AS client_level", "market_index"
        )
        .selectExpr("*", "daily_revenue / (client_level * market_index) AS relative")
    )


def _fit_log_seasonal_index(
    monthly: DataFrame, month_offset: Column, num_months: int
) -> np.ndarray:
    """Solve for each month's log seasonal index by conjugate gradients.

    The solver starts at 0 and preserves the sum over each connected component of months (linked by
    shared clients), so each component's log indices sum to 0.
    """
    entry = F.struct(month_offset.alias("month"), F.log("daily_revenue").alias("log"))
    clients = materialize(
        monthly.groupBy("client_id").agg(F.collect_list(entry).alias("own"))
    )

    def sum_deviations(values_expr: str, vector: np.ndarray) -> np.ndarray:
        """Subtract each client's mean from its values and sum the deviations by month."""
        with_vector = clients.withColumn(
            "vector", nested_literal(vector.tolist(), "array<double>")
        )
        mean_expr = (
            "aggregate(values, 0D, (total, value) -> total + value) / size(values)"
        )
        with_mean = with_vector.selectExpr(
            "own.month", f"{values_expr} AS values"
        ).selectExpr("month", "values", f"{mean_expr} AS mean")
        exploded = with_mean.selectExpr("inline(arrays_zip(month, values))", "mean")
        return _collect_monthly_vector(exploded, "sum(values - mean)", num_months)

    client_counts = _collect_monthly_vector(
        clients.selectExpr("inline(own)"), "count(*)", num_months
    )
    log_index = np.zeros(num_months)
    residual = direction = sum_deviations("own.log", log_index)
    while (np.abs(residual) > _CONVERGENCE_TOLERANCE * client_counts).any():
        matvec = sum_deviations(
            "transform(own.month, month -> vector[month])", direction
        )
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ matvec)
        log_index = log_index + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + residual @ residual / residual_norm_sq * direction
    return log_index


def _collect_monthly_vector(
    df: DataFrame, agg_expr: str, num_months: int
) -> np.ndarray:
    vector = np.zeros(num_months)
    for month, value in df.groupBy("month").agg(F.expr(agg_expr)).collect():
        vector[month] = value
    return vector
