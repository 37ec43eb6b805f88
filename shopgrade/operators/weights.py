"""Rebalancing of configured weights over each client's available metrics and segments.

A shop without subscriptions should not lose points for them, so the weight of anything it never
reports is redistributed among the rest. Availability is based on the full history. The rebalanced
``metric_weights`` are an array in workbook order, with null for each removed metric.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from shopgrade.functions.arithmetic import safe_divide
from shopgrade.functions.expressions import nested_literal, aliased_columns
from shopgrade.operators.workbooks import Weight, Workbook

SUBSCRIBER_METRIC = "cts"
SUBSCRIBER_MEASURE = "new_customers_subscribers"


def rebalance_segment_weights(
    segments_df: DataFrame,
    workbook: Workbook,
    group_cols: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Add ``segment_weight``, given one row per group and ``partition`` observed in its history.

    If a configured segment is missing, ``segments_refitted`` is true and the remaining weights
    are normalized to sum to 1. The weight is null for 'all' and for unconfigured segments.
    ``extra_aggs`` are computed per group in the same pass.
    """
    configured_weights = {
        s.name: s.weight for s in workbook.segments if s.name != "all"
    }
    group_window = (
        f"(PARTITION BY {', '.join(group_cols)} ORDER BY partition"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    aggregates = {
        "kept": "count(configured)",
        "kept_weight": "sum(configured)",
    } | extra_aggs
    is_rebalanced = f"kept < {len(workbook.segments)}"
    return (
        segments_df.withColumn(
            "configured",
            nested_literal(configured_weights, "map<string, double>")[
                segments_df.partition
            ],
        )
        .select(
            "*",
            *aliased_columns(
                **{
                    k: f"{agg_expr} OVER {group_window}"
                    for k, agg_expr in aggregates.items()
                }
            ),
        )
        .selectExpr(
            "* EXCEPT (configured, kept, kept_weight)",
            f"{is_rebalanced} AS segments_refitted",
            f"""if({is_rebalanced} AND configured IS NOT NULL,
                   {safe_divide("configured", "kept_weight")}, configured) AS segment_weight""",
        )
    )


def get_additive_measures(workbook: Workbook) -> list[str]:
    """Return the additive revenue metrics, which a client may or may not report."""
    return [
        name for name, metric in workbook.formulas.items() if not metric.denominator
    ]


def rebalance_revenue_metric_weights(
    history: DataFrame, workbook: Workbook
) -> DataFrame:
    """Add ``metric_weights`` based on each additive measure's ``reports_<measure>`` flag.

    Ratios are always kept. If a metric is removed, the other weights are normalized to sum to 1.
    """
    keep_conditions = {
        name: f"reports_{name}" for name in get_additive_measures(workbook)
    }
    return _rebalance_metric_weights(
        history,
        workbook.metrics,
        keep_conditions,
        lambda w: safe_divide(w, "kept_weight"),
    )


def fit_marketing_metrics(history: DataFrame, workbook: Workbook) -> DataFrame:
    """Add ``metric_weights`` based on the lifetime number of subscribers acquired.

    Without subscribers, the subscriber conversion rate is removed and its weight is redistributed
    proportionally. The configured total is preserved rather than normalized to 1.
    """
    keep_conditions = {
        SUBSCRIBER_METRIC: f"coalesce(lifetime_{SUBSCRIBER_MEASURE}, 0) != 0"
    }
    return _rebalance_metric_weights(
        history,
        workbook.metrics,
        keep_conditions,
        lambda w: f"{w} + if(kept_weight > 0, {safe_divide(w, 'kept_weight')} * removed_weight, 0D)",
    )


def with_ranks(
    weights_df: DataFrame,
    configured_weights: Sequence[Weight],
    name_col: str,
    is_rebalanced: str,
) -> DataFrame:
    """Rank each client's remaining weights as configured, or renumber from 1 if rebalanced."""
    ranks = nested_literal(
        {weight.name: weight.rank for weight in configured_weights}, "map<string, int>"
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY client_id ORDER BY weight_rank, {name_col})"
    )
    return (
        weights_df.filter("weight IS NOT NULL")
        .withColumn("weight_rank", ranks[weights_df[name_col]])
        .selectExpr(
            "client_id",
            name_col,
            "weight",
            f"if({is_rebalanced}, {row_number_expr}, weight_rank) AS weight_rank",
        )
    )


def _rebalance_metric_weights(
    history: DataFrame,
    metrics: Sequence[Weight],
    keep_conditions: Mapping[str, str],
    rebalance: Callable[[str], str],
) -> DataFrame:
    terms = [
        (keep_conditions.get(metric.name, "true"), f"{metric.weight!r}D")
        for metric in metrics
    ]
    kept_weight = "".join(
        f" + if({is_kept}, {weight}, 0D)" for is_kept, weight in terms
    )
    removed_weight = "".join(
        f" + if({is_kept}, 0D, {weight})" for is_kept, weight in terms
    )
    weights_sql = ", ".join(
        f"CASE WHEN NOT metrics_refitted THEN {weight} WHEN {is_kept} THEN {rebalance(weight)} END"
        for is_kept, weight in terms
    )
    return history.selectExpr(
        "*",
        f"NOT ({' AND '.join(['true', *keep_conditions.values()])}) AS metrics_refitted",
        f"0D{kept_weight} AS kept_weight",
        f"0D{removed_weight} AS removed_weight",
    ).selectExpr(
        "* EXCEPT (kept_weight, removed_weight)",
        f"CAST(array({weights_sql}) AS ARRAY<DOUBLE>) AS metric_weights",
    )
