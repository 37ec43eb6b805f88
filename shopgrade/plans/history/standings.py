"""Client rankings and month-over-month score trends."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import TOLERANCE
from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.operators.skew import magnitude_bucket_expr, with_running_total
from shopgrade.plans.history.backfill import (
    build_month_end_runs,
    compute_month_end_scores,
)
from shopgrade.plans.scoring import RUN_KEY, ScoringPlanner

MIN_STREAK_LENGTH = 3

_MONTHLY_WINDOW = "OVER (PARTITION BY tree_name, client_id ORDER BY as_of)"
_IS_CONSECUTIVE_MONTH = (
    f"lag(as_of) {_MONTHLY_WINDOW} = last_day(add_months(as_of, -1))"
)


def client_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all clients per scorecard and month end, including their previous month's rank."""
    return rank_clients(_build_score_history(spark, input_dir))


def score_decline_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find clients whose score declined for at least three consecutive months."""
    return find_decline_streaks(_build_score_history(spark, input_dir))


def rank_clients(history: DataFrame) -> DataFrame:
    """Rank month-end scores by points per unit of graded weight. Ties share the better rank.

    To avoid sorting a whole month in one task, clients are first counted per distinct average.
    A bucketed running count then gives the number of clients above each average plus the tolerance.
    """
    leaderboard_key = ["tree_name", "as_of"]
    client_averages = history.filter("graded_weight > 0").selectExpr(
        *RUN_KEY, "score / graded_weight AS average_points"
    )
    count_row = record(mark="average_points", counted="clients")
    probe_row = record(mark=f"average_points + {TOLERANCE}", counted="0L")
    counts_and_probes = (
        client_averages.groupBy(*leaderboard_key, "average_points")
        .agg(*aliased_columns(clients="count(*)"))
        .selectExpr(
            *leaderboard_key,
            "average_points",
            f"inline(array({count_row}, {probe_row}))",
        )
    )
    ranks = (
        with_running_total(
            counts_and_probes,
            leaderboard_key,
            "mark",
            magnitude_bucket_expr("mark"),
            "counted",
        )
        .filter("counted = 0")
        .selectExpr(
            *leaderboard_key,
            "average_points",
            "group_total - running_total + 1 place",
            "group_total peers",
        )
    )
    return client_averages.join(ranks, [*leaderboard_key, "average_points"]).selectExpr(
        *leaderboard_key,
        "client_id",
        "average_points",
        "place",
        "peers",
        f"if({_IS_CONSECUTIVE_MONTH}, lag(place) {_MONTHLY_WINDOW}, NULL) AS previous_place",
    )


def find_decline_streaks(history: DataFrame) -> DataFrame:
    """Return one row per streak of at least ``MIN_STREAK_LENGTH`` consecutive monthly declines."""
    declines = history.selectExpr(
        *RUN_KEY,
        "score",
        f"if({_IS_CONSECUTIVE_MONTH}, lag(score) {_MONTHLY_WINDOW}, NULL) AS previous_score",
        f"lead(as_of) {_MONTHLY_WINDOW} IS NULL AS is_latest",
    ).filter(f"previous_score - score > {TOLERANCE}")
    return (
        declines.selectExpr(
            "*", f"{month_number('as_of')} - row_number() {_MONTHLY_WINDOW} AS streak"
        )
        .groupBy("tree_name", "client_id", "streak")
        .agg(
            *aliased_columns(
                first_as_of="min(as_of)",
                last_as_of="max(as_of)",
                months="int(count(*))",
                score_before="min_by(previous_score, as_of)",
                score_after="max_by(score, as_of)",
                ongoing="any(is_latest)",
            )
        )
        .filter(f"months >= {MIN_STREAK_LENGTH}")
        .drop("streak")
    )


def _build_score_history(spark: SparkSession, input_dir: str) -> DataFrame:
    scoring = ScoringPlanner.open(spark, input_dir)
    return compute_month_end_scores(
        scoring, build_month_end_runs(scoring), scoring.metrics
    ).drop("detail_rows")
