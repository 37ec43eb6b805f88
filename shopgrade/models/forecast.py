"""Four-week daily revenue forecast."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import safe_divide, total
from shopgrade.functions.expressions import aliased_columns
from shopgrade.plans.reports.revenue import daily_revenue
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.workspace import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 28
BASELINE_DAYS, FEWEST_BASELINE_DAYS = 56, 7

_WEEKDAYS = range(7)
# Exactly 52 weeks, so weekdays stay aligned across years.
_YEAR_DAYS = 364
_LOOKBACK_YEARS = 2
_LEVEL_HALF_LIFE_DAYS = 28
# Shrinkage priors: the sample size at which a client or seasonal estimate gets 50% weight.
_WEEKDAY_PRIOR, _SEASON_PRIOR = 20, 200
# Cap each day at this multiple of its expected revenue.
_OUTLIER_CAP = 3


def revenue_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each client's latest four weeks, returning forecasts alongside actuals.

    The forecast is the product of the client's recent level, its weekday pattern and a seasonal
    factor based on the market-wide median actual-to-expected ratio for the same weeks of the last
    two years. Publishes ``forecast_errors``, which compares it with an eight-week mean baseline.
    """
    facts = Inputs(spark, input_dir).read("revenue_facts")
    last_day = facts.selectExpr("unix_date(max(order_date))").first()[0] or 0
    predictions = materialize(
        _predict(daily_revenue(facts), last_day - HORIZON_DAYS + 1)
    )
    # Round so the exact median only has to count a few hundred distinct values.
    actual_ratio = f"round(least(greatest(actual / expected, 0), {_OUTLIER_CAP}), 2)"
    sample_weight = f"count(*) / (count(*) + {_SEASON_PRIOR})"
    prior_years = predictions.filter(
        "years_back > 0 AND actual IS NOT NULL AND expected > 0"
    )
    seasonal_factor = prior_years.selectExpr(
        f"1 + coalesce(median({actual_ratio}) - 1, 0) * {sample_weight}"
    ).first()[0]

    forecasts = predictions.filter("years_back = 0").selectExpr(
        "client_id",
        "order_date",
        "baseline",
        "actual",
        f"expected * {seasonal_factor!r}D AS forecast",
    )
    errors = forecasts.agg(
        *aliased_columns(
            days="count(actual)",
            forecast_error="avg(abs(forecast - actual) / baseline)",
            baseline_error="avg(abs(baseline - actual) / baseline)",
        )
    )
    report = Outputs(spark, output_dir).publish("forecast_errors", errors)
    log.info("revenue forecast: %s", report.first())
    return forecasts


def _predict(daily: DataFrame, first_day: int) -> DataFrame:
    """Predict revenue as level times weekday pattern for the horizon and its prior-year weeks."""
    series_keys = ["years_back", "client_id"]
    days = (
        daily.selectExpr("*", f"explode(sequence(0, {_LOOKBACK_YEARS})) AS years_back")
        .selectExpr(
            "*",
            f"unix_date(order_date) + years_back * {_YEAR_DAYS} - {first_day} AS day",
        )
        .filter(f"day BETWEEN -{_YEAR_DAYS} AND {HORIZON_DAYS - 1}")
    )
    client_stats = materialize(_client_history(days.filter("day < 0"), series_keys))
    market_lifts = client_stats.groupBy("years_back").agg(
        *aliased_columns(
            **{
                f"market_{d}": f"(sum(lift_{d}) + 1) / (sum(days_{d}) + 1)"
                for d in _WEEKDAYS
            }
        )
    )
    weekday_pattern = ", ".join(
        f"(lift_{d} + {_WEEKDAY_PRIOR} * market_{d}) / (days_{d} + {_WEEKDAY_PRIOR})"
        for d in _WEEKDAYS
    )
    level = safe_divide(
        "recent_revenue", " + ".join(f"recency_{d} * pattern[{d}]" for d in _WEEKDAYS)
    )
    actuals = days.filter("day >= 0").selectExpr(
        *series_keys, "day", "revenue AS actual"
    )
    return (
        client_stats.filter(f"baseline_days >= {FEWEST_BASELINE_DAYS} AND baseline > 0")
        # Safe to broadcast: one row per year.
        .join(F.broadcast(market_lifts), "years_back")
        .selectExpr("*", f"array({weekday_pattern}) AS pattern")
        .selectExpr("*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day")
        .selectExpr(
            *series_keys, "day", "baseline", f"{level} * pattern[day % 7] AS expected"
        )
        .join(actuals, [*series_keys, "day"], "left")
        .selectExpr("*", f"date_from_unix_date({first_day} + day) AS order_date")
    )


def _client_history(days: DataFrame, series_keys: list[str]) -> DataFrame:
    """Aggregate the baseline, recency-weighted revenue and weekday lifts for each series.

    Daily lift is relative to the mean of its four-week block, which removes trend and seasonality.
    """
    block_mean = f"avg(sales) OVER (PARTITION BY {', '.join(series_keys)}, floor(day / {HORIZON_DAYS}))"
    is_recent = f"day >= -{BASELINE_DAYS}"
    weekday_aggs = {
        f"{name}_{d}": total(f"if(pmod(day, 7) = {d}, {value}, 0)")
        for name, value in (("lift", "lift"), ("days", "1"), ("recency", "recency"))
        for d in _WEEKDAYS
    }
    return (
        days.selectExpr("*", "greatest(double(revenue), 0) AS sales")
        .selectExpr(
            "*",
            f"least({safe_divide('sales', block_mean)}, {_OUTLIER_CAP}) AS lift",
            f"if({is_recent}, pow(2, day / {_LEVEL_HALF_LIFE_DAYS}), 0) AS recency",
        )
        .groupBy(*series_keys)
        .agg(
            *aliased_columns(
                baseline_days=f"count_if({is_recent})",
                baseline=safe_divide(
                    f"sum(if({is_recent}, revenue, 0))", f"count_if({is_recent})"
                ),
                recent_revenue="sum(recency * sales)",
                **weekday_aggs,
            )
        )
    )
