"""The marketing scorecard: advertising efficiency by level and change, and the channel mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions import grades
from shopgrade.functions.arithmetic import safe_divide, sum_columns
from shopgrade.functions.expressions import nested_literal, aliased_columns
from shopgrade.operators.calendar import BOUND_COLUMNS
from shopgrade.operators.grading import with_grade
from shopgrade.operators.ledger import CLIENT_KEY, PrefixSumTable
from shopgrade.operators.metrics import SIDES, compare_metrics, with_change
from shopgrade.operators.postings import (
    FIXED_POINT_SCALE,
    Counters,
    sum_counters,
    encode_measures,
)
from shopgrade.operators.tabs import CHANGE_BAND_TAB, LEVEL_BAND_TAB
from shopgrade.operators.weights import SUBSCRIBER_MEASURE, fit_marketing_metrics
from shopgrade.operators.workbooks import Workbook
from shopgrade.sources.schemas import MEASURES

# Minimum share of ad spend for a channel to be considered material and reported.
MIN_SPEND_SHARE = 0.07

SPEND_MIX_PREFIX = "spend_mix_"

# Shards are tracked in a bitmask, one per bit of a long.
_CHANNEL_SHARDS = 64

DAILY_KEY = ("client_id", "order_date")
DAILY_MEASURES = MEASURES["marketing_facts"] + MEASURES["traffic_daily"]

# Response to a filtered request whose slice has no ad spend.
NO_DATA_MESSAGE = "Marketing data not found for the selected filters. No conclusions needed from this tree. Conclude ignoring this tree"

DETAIL_COLUMNS = (
    "variable",
    "date_field",
    "currentvalue",
    "comparison_value",
    "change",
    "change_grade",
    "absolute_grade",
    "grade",
    "partition",
    "weight",
    "math_eval",
)


def encode_marketing_facts(
    facts: DataFrame, sums: Sequence[str], *keys: str
) -> DataFrame:
    """Encode marketing facts as counters keyed by client and day, always including new subscribers."""
    measures = sorted({*sums, SUBSCRIBER_MEASURE} - set(MEASURES["traffic_daily"]))
    return encode_measures(facts, [*DAILY_KEY, *keys], measures)


def encode_channel_spend(spend: DataFrame, *keys: str) -> DataFrame:
    """Encode ad spend as counters keyed by client, day and channel, dropping null channels."""
    attributed_df = spend.filter("marketing_channel IS NOT NULL")
    return encode_measures(
        attributed_df, [*DAILY_KEY, "marketing_channel", *keys], ["marketing_spend"]
    )


def with_traffic(daily_df: DataFrame, traffic: DataFrame) -> DataFrame:
    """Left join the client's total daily site traffic to marketing counters, defaulting to 0."""
    visits_df = sum_counters(
        encode_measures(traffic, DAILY_KEY, MEASURES["traffic_daily"]), *DAILY_KEY
    )
    counter_cols = [name for name in visits_df.columns if name not in daily_df.columns]
    # In a hash table, traffic takes about 30x its on-disk size, so it must not be broadcast.
    daily_traffic_df = visits_df.select(*DAILY_KEY, *counter_cols).hint("merge")
    return daily_df.join(daily_traffic_df, list(DAILY_KEY), "left").fillna(
        0, counter_cols
    )


def build_daily_counters(
    facts: DataFrame, traffic: DataFrame, sums: Sequence[str]
) -> DataFrame:
    """Aggregate marketing counters per client and day, and join site traffic."""
    return with_traffic(
        sum_counters(encode_marketing_facts(facts, sums), *DAILY_KEY), traffic
    )


def compare(
    prefix_sums: PrefixSumTable, runs: DataFrame, workbook: Workbook
) -> DataFrame:
    """Compute each run's metric rows for the windows with data in either range."""
    periods = prefix_sums.periods(runs, workbook).filter("has_facts")
    return compare_metrics(periods, workbook.formulas, prefix_sums.ticks)


def with_blended_grade(rows: DataFrame, workbook: Workbook) -> DataFrame:
    """Grade metric rows by change and by level, and blend both into ``points`` and ``grade``."""
    rows = with_grade(rows, workbook, CHANGE_BAND_TAB, "change", "change_grade")
    rows = with_grade(rows, workbook, LEVEL_BAND_TAB, "currentvalue", "absolute_grade")
    return rows.selectExpr(
        "*", f"{grades.blend('absolute_grade_points', 'change_grade_points')} AS points"
    ).selectExpr("*", f"{grades.to_letter_grade('points')} AS grade")


def with_weight(rows: DataFrame, workbook: Workbook) -> DataFrame:
    """Add ``weight`` to metric rows; null for removed metrics and unlisted long-term windows.

    A long-term metric uses its own window weights instead of the workbook defaults.
    """
    window_weights_by_metric = [
        workbook.long_term.get(name, workbook.windows) for name in workbook.formulas
    ]
    weight_matrix = [
        [weights.get(window) for window in workbook.windows]
        for weights in window_weights_by_metric
    ]
    return rows.withColumn(
        "grid", nested_literal(weight_matrix, "array<array<double>>")
    ).selectExpr(
        "*", "metric_weights[metric_no] * grid[metric_no][window_no] AS weight"
    )


def grade(
    prefix_sums: PrefixSumTable, runs: DataFrame, workbook: Workbook
) -> DataFrame:
    """Return each run's graded metric rows, including metrics that dropped to zero."""
    metrics_df = compare(
        prefix_sums.transform(fit_marketing_metrics, workbook), runs, workbook
    )
    return (
        with_blended_grade(
            with_weight(metrics_df, workbook).filter("weight IS NOT NULL"), workbook
        )
        .selectExpr("*", "'all' AS partition", "weight * points AS math_eval")
        .select(*runs.columns, *DETAIL_COLUMNS)
    )


def spend_mix(
    channel_daily_df: DataFrame,
    runs: DataFrame,
    workbook: Workbook,
    subject: Sequence[str] = CLIENT_KEY,
) -> DataFrame:
    """Return each material channel's spend share in both ranges, as ungraded, zero-weight rows.

    Channel names are free text, so their cardinality per client is unbounded. Channels are hashed
    into shards, and the client's total spend per range is computed as a separate series and
    replicated to each shard.
    """
    shard_keys = [*subject, "channel_shard"]
    sharded_df = channel_daily_df.selectExpr(
        "*", f"hash(marketing_channel) & {_CHANNEL_SHARDS - 1} AS channel_shard"
    )
    prefix_sums = PrefixSumTable.build(
        sharded_df.repartition(*shard_keys), shard_keys, "marketing_channel"
    )
    periods = prefix_sums.look_up(
        prefix_sums.join(_compute_total_spend(sharded_df, runs, workbook, subject))
    )

    def spend_share_expr(side: str) -> str:
        return safe_divide(
            f"{prefix_sums.ticks(side, 'marketing_spend')} / {FIXED_POINT_SCALE}",
            f"{side}_total",
        )

    shares_df = periods.selectExpr(
        *runs.columns,
        f"concat('{SPEND_MIX_PREFIX}', marketing_channel) AS variable",
        "date_field",
        f"{spend_share_expr('current')} AS currentvalue",
        f"{spend_share_expr('comparison')} AS comparison_value",
    )
    material_shares_df = shares_df.filter(
        f"greatest(currentvalue, comparison_value) >= {MIN_SPEND_SHARE}D"
    )
    ungraded_exprs = dict.fromkeys(
        ["change_grade", "absolute_grade", "grade"], f"'{grades.NOT_GRADED}'"
    )
    return with_change(material_shares_df).select(
        "*",
        *aliased_columns(
            **ungraded_exprs, partition="'all'", weight="0D", math_eval="0D"
        ),
    )


def _compute_total_spend(
    sharded_df: DataFrame, runs: DataFrame, workbook: Workbook, subject: Sequence[str]
) -> DataFrame:
    """Sum spend across channels per run and window, replicated to each of the subject's shards."""
    agg_exprs = sum_columns(Counters(sharded_df).columns) | {
        "shards": "bit_or(shiftleft(1L, channel_shard))"
    }
    daily_totals_df = sharded_df.groupBy(*subject, "order_date").agg(
        *aliased_columns(**agg_exprs)
    )
    shard_mask = F.expr(f"bit_or(shards) OVER (PARTITION BY {', '.join(subject)})")
    shard_ids = F.expr(
        f"filter(sequence(0, {_CHANNEL_SHARDS - 1}), i -> getbit(shards, i) = 1)"
    )
    prefix_sums = PrefixSumTable.build(
        daily_totals_df.withColumn("shards", shard_mask), subject, "shards"
    )
    prefix_sums = prefix_sums.transform(
        lambda rows: rows.withColumn("shards", shard_ids)
    )
    return prefix_sums.periods(runs, workbook).selectExpr(
        *runs.columns,
        "date_field",
        *BOUND_COLUMNS,
        *(
            f"{prefix_sums.ticks(side, 'marketing_spend')} / {FIXED_POINT_SCALE} AS {side}_total"
            for side in SIDES
        ),
        "explode(shards) AS channel_shard",
    )
