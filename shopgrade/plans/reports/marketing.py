"""Marketing performance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import safe_divide, total, sum_columns
from shopgrade.functions.dates import week_of
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.operators import marketing
from shopgrade.operators.ledger import PrefixSumTable
from shopgrade.operators.metrics import MARKETING_METRICS, get_required_sums
from shopgrade.operators.skew import magnitude_bucket_expr, with_running_total
from shopgrade.plans.reports.revenue import with_month
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.workspace import materialize

ROLLING_WINDOW_DAYS = (7, 28)
ROLLING_METRICS = {
    name: MARKETING_METRICS[name] for name in ("mer", "roas", "cpa", "cvr")
}
BENCHMARK_METRICS = {
    name: MARKETING_METRICS[name] for name in ("mer", "roas", "cpa", "cpc")
}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Fraction of adstock retained after one week.
WEEKLY_CARRY_OVER = 0.5


def rolling_marketing_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each client's marketing KPIs over the trailing 7 and 28 calendar days."""
    inputs = Inputs(spark, input_dir)
    measures = get_required_sums(ROLLING_METRICS.values())
    facts = inputs.read("marketing_facts").filter("order_date IS NOT NULL")
    prefix_sums = PrefixSumTable.build(
        marketing.build_daily_counters(facts, inputs.read("traffic_daily"), measures)
    )
    window_bounds = "date_sub(order_date, span_days - 1)", "order_date"
    rolling_sums = {
        name: prefix_sums.sum_between(name, *window_bounds) for name in measures
    }
    key = [*marketing.DAILY_KEY, "span_days"]
    return (
        prefix_sums.days()
        .selectExpr("*", f"explode(array{ROLLING_WINDOW_DAYS}) AS span_days")
        .select(
            *key,
            *aliased_columns(
                days_present=prefix_sums.days_between(*window_bounds), **rolling_sums
            ),
        )
        .select(
            *key,
            "days_present",
            "marketing_spend",
            *aliased_columns(
                **{name: metric.value() for name, metric in ROLLING_METRICS.items()}
            ),
        )
    )


def peer_benchmarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Benchmark each client's monthly marketing metrics against all clients, with exact quartiles."""
    metric_structs = ", ".join(
        record(
            variable=f"'{name}'",
            value=f"if(least({', '.join(sorted(metric.sums))}) > 0, {metric.value()}, NULL)",
        )
        for name, metric in BENCHMARK_METRICS.items()
    )
    monthly_metrics = (
        with_month(Inputs(spark, input_dir).read("marketing_facts"))
        .groupBy("client_id", "month_start")
        .agg(
            *aliased_columns(
                **sum_columns(get_required_sums(BENCHMARK_METRICS.values()))
            )
        )
        .selectExpr("client_id", "month_start", f"inline(array({metric_structs}))")
        .filter("value IS NOT NULL")
    )
    return with_peer_percentiles(materialize(monthly_metrics))


def with_peer_percentiles(monthly_metrics: DataFrame) -> DataFrame:
    """Add the quartiles of each month and variable, and the share of peers below each value.

    Ranks come from a bucketed running count, so no single task holds all clients for a month.
    """
    group_key = ["month_start", "variable"]
    value_counts = monthly_metrics.groupBy(*group_key, "value").agg(
        *aliased_columns(clients="count(*)")
    )
    ranked = materialize(
        with_running_total(
            value_counts, group_key, "value", magnitude_bucket_expr("value"), "clients"
        ).selectExpr(
            *group_key,
            "value",
            "running_total",
            "running_total - clients below",
            "group_total peers",
        )
    )

    def value_at_expr(position: str) -> str:
        return f"max(if({position} BETWEEN below AND running_total - 1, value, NULL))"

    def quantile_expr(probability: float) -> str:
        position = f"{probability}D * (peers - 1)"
        lower = value_at_expr(f"floor({position})")
        upper = value_at_expr(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    quartiles = ranked.groupBy(*group_key).agg(
        *aliased_columns(**{k: quantile_expr(v) for k, v in QUARTILES.items()})
    )
    return (
        monthly_metrics.join(ranked, [*group_key, "value"])
        # Small enough to broadcast: one row per month and metric.
        .join(F.broadcast(quartiles), group_key).selectExpr(
            "client_id",
            *group_key,
            "value",
            "peers",
            *QUARTILES,
            "below / peers share_below",
        )
    )


def channel_adstock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each channel's weekly adstock (spend with decayed carry-over) and share of the total."""
    weekly_spend = (
        Inputs(spark, input_dir)
        .read("channel_spend")
        .filter("order_date IS NOT NULL AND marketing_channel IS NOT NULL")
        .groupBy(
            "client_id",
            "marketing_channel",
            *aliased_columns(week_start=week_of("order_date")),
        )
        .agg(*aliased_columns(spend=f"greatest({total('marketing_spend')}, 0)"))
    )
    # Both collections hold at most one element per calendar week.
    client_weeks = weekly_spend.groupBy("client_id").agg(
        *aliased_columns(weeks="sort_array(collect_set(week_start))")
    )
    spend_by_channel = weekly_spend.groupBy("client_id", "marketing_channel").agg(
        *aliased_columns(
            since="min(week_start)",
            spent="map_from_entries(collect_list(struct(week_start, spend)))",
        )
    )
    decay = f"pow({WEEKLY_CARRY_OVER}D, datediff(weeks[i], get(weeks, i - 1)) / 7)"
    next_adstock = f"double(coalesce(spent[weeks[i]], 0)) + coalesce(get(stock, i - 1) * {decay}, 0D)"
    adstock_series = f"""aggregate(sequence(0, size(weeks) - 1), CAST(array() AS ARRAY<DOUBLE>),
                           (stock, i) -> concat(stock, array({next_adstock})))"""
    total_adstock = "sum(adstock) OVER (PARTITION BY client_id, week_start)"
    return (
        spend_by_channel.join(client_weeks, "client_id")
        .selectExpr("* EXCEPT (weeks)", "filter(weeks, week -> week >= since) AS weeks")
        .selectExpr(
            "client_id",
            "marketing_channel",
            f"""inline(zip_with(weeks, {adstock_series}, (week_start, adstock) ->
                struct(week_start, coalesce(spent[week_start], 0) AS spend, adstock)))""",
        )
        .selectExpr(
            "client_id",
            "week_start",
            "marketing_channel",
            "spend",
            "adstock",
            f"{safe_divide('adstock', total_adstock)} AS share",
        )
    )
