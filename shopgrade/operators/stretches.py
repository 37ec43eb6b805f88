"""Pre-aggregation of daily facts between date range boundaries.

The date ranges of one run have about forty boundaries (``edges``): the last day of a range, or the
day before one starts. All days between two consecutive boundaries belong to the same ranges, so
they can be summed into one row. For a nightly job, this reduces years of facts to a few dozen rows
per series.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.calendar import BOUNDARY_EXPRS, with_windows
from shopgrade.operators.postings import sum_counters

# A run touches at most 48 months of 12 bytes each, so this limit keeps a broadcast below 60 MB.
MOST_RUNS_TO_BROADCAST = 100_000

# Map lookups are linear scans. Beyond this size it is cheaper to treat every day as a boundary.
_MAX_MONTHS = 120
_ALL_DAYS_MASK = -1


def build_range_boundaries(
    runs: DataFrame, windows: Mapping[str, float], *group_cols: str
) -> DataFrame:
    """Build each group's ``edges``: a map from month end to a bitmask of boundary days.

    The day-over-day window is always included, so that ``as_of`` is also a boundary.
    """
    dates_df = runs.select(*group_cols, "as_of").distinct()
    if group_cols:
        dates_df = dates_df.repartition(*group_cols)
    return (
        with_windows(dates_df, {"DoD PD": 0, **windows})
        .selectExpr(
            *group_cols, f"explode(array({', '.join(BOUNDARY_EXPRS.values())})) AS edge"
        )
        .groupBy(*group_cols, *aliased_columns(month_end="last_day(edge)"))
        .agg(*aliased_columns(days="bit_or(shiftleft(1L, day(edge)))"))
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                edges="map_from_entries(collect_list(struct(month_end, days)))"
            )
        )
    )


def snap_to_boundaries(rows: DataFrame) -> DataFrame:
    """Round each ``order_date`` up to the next boundary in ``edges``, or to the month end.

    Rows with null ``edges`` keep their original date.
    """
    is_usable = f"size(edges) BETWEEN 0 AND {_MAX_MONTHS}"
    day_mask = f"if({is_usable}, edges[last_day(order_date)], {_ALL_DAYS_MASK})"
    remaining_mask = f"nullif(shiftright({day_mask}, day(order_date)), 0)"
    trailing_zeros = "bit_count(~ahead & (ahead - 1))"
    return rows.selectExpr("*", f"{remaining_mask} AS ahead").selectExpr(
        "* EXCEPT (order_date, edges, ahead)",
        f"coalesce(date_add(order_date, {trailing_zeros}), last_day(order_date)) AS order_date",
    )


def are_few(runs: DataFrame) -> bool:
    """Count the runs and return whether one row per client is small enough to broadcast."""
    return runs.count() <= MOST_RUNS_TO_BROADCAST


def with_boundaries(
    facts_df: DataFrame,
    runs: DataFrame,
    windows: Mapping[str, float],
    can_broadcast: bool,
) -> DataFrame:
    """Add the ``edges`` column to the facts without shuffling them.

    If ``can_broadcast`` (see ``are_few``), each client gets its own boundaries, and clients without
    runs are dropped. Otherwise all clients are kept and share one set of boundaries. That set is
    limited to the ten years around the median run date, so a few mistyped dates cannot disable
    pre-aggregation for every client.
    """
    if can_broadcast:
        return facts_df.join(
            F.broadcast(build_range_boundaries(runs, windows, "client_id")), "client_id"
        )
    median_month = runs.selectExpr(
        f"approx_percentile({month_number('as_of')}, 0.5)"
    ).first()[0]
    in_range_template = (
        f"abs({month_number('{0}')} - {median_month}) < {_MAX_MONTHS // 2}"
    )
    boundaries_df = build_range_boundaries(runs, windows).selectExpr(
        f"map_filter(edges, (month_end, days) -> {in_range_template.format('month_end')})"
    )
    return facts_df.withColumn(
        "edges",
        F.when(F.expr(in_range_template.format("order_date")), boundaries_df.scalar()),
    )


def aggregate_for_runs(
    postings_df: DataFrame,
    runs: DataFrame,
    windows: Mapping[str, float],
    series_col: str,
    force_broadcast: bool = False,
) -> DataFrame:
    """Sum the postings of the runs' clients by client, series and interval between boundaries.

    Set ``force_broadcast`` to skip counting the runs when ``are_few`` is already known to be true.
    """
    can_broadcast = force_broadcast or are_few(runs)
    snapped_df = snap_to_boundaries(
        with_boundaries(postings_df, runs, windows, can_broadcast)
    )
    aggregated_df = sum_counters(snapped_df, "client_id", series_col, "order_date")
    return (
        aggregated_df if can_broadcast else filter_to_run_clients(aggregated_df, runs)
    )


def compact_daily_counters(
    daily_df: DataFrame,
    runs: DataFrame,
    windows: Mapping[str, float],
    force_broadcast: bool = False,
) -> DataFrame:
    """Sum daily counters by client and interval between boundaries.

    Like ``aggregate_for_runs``, but for input already limited to the runs' clients, with one row
    per client and day. It is no longer skewed, so it is summed after the shuffle by client that a
    prefix sum table needs anyway.
    """
    snapped_df = snap_to_boundaries(
        with_boundaries(daily_df, runs, windows, force_broadcast or are_few(runs))
    )
    return sum_counters(snapped_df.repartition("client_id"), "client_id", "order_date")


def filter_to_run_clients(aggregated_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter aggregated rows to clients that have a run.

    Spark pushes this join down to the scan if the runs are small enough to broadcast. Otherwise it
    stays above the aggregation, where the data is no longer skewed. A broadcast retains duplicate
    keys, so the client IDs are deduplicated first.
    """
    return aggregated_df.join(
        runs.select("client_id").distinct(), "client_id", "left_semi"
    )
