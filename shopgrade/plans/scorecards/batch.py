"""Batch jobs that score the requested runs and publish the results."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.operators import cohort
from shopgrade.operators.grading import score_runs
from shopgrade.operators.routing import REJECTED
from shopgrade.plans.scoring import ScoringPlanner, build_per_scorecard
from shopgrade.session import run_concurrently
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs

log = logging.getLogger(__name__)


def scorecard_batch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scorecard of every accepted, unfiltered request, and return each run's score.

    Publishes a ``<scorecard>_detail`` table per scorecard, ``calendars``, ``cohort_matrices`` and
    ``rejected_requests``, followed by ``scores``. Each table is overwritten atomically, so the
    job is safe to rerun after an interruption.
    """
    planner = ScoringPlanner.open(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    requested_df = planner.requested

    def publish_detail_and_score(scorecard: str, runs_df: DataFrame) -> DataFrame:
        scores_df = _compute_scores(
            planner,
            scorecard,
            runs_df,
            _publish_detail(planner, scorecard, runs_df, outputs),
        )
        return scores_df.selectExpr(
            "*", f"{len(planner.workbook(scorecard).windows)}L AS windows"
        )

    def publish_auxiliary_tables() -> None:
        outputs.publish_all(
            rejected_requests=planner.requests.filter(REJECTED),
            calendars=build_per_scorecard(requested_df, planner.calendar),
            cohort_matrices=cohort.build_matrix_rows(
                planner.recent_cohorts(planner.runs("cohort"))
            ),
        )

    scores_df, _ = run_concurrently(
        [
            lambda: build_per_scorecard(requested_df, publish_detail_and_score),
            publish_auxiliary_tables,
        ]
    )
    published_df = outputs.publish("scores", scores_df)
    _warn_unweighted_segments(published_df)
    return published_df.drop("unweighted_rows")


def revenue_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade the change in each requested client's sales by metric, window and customer segment.

    Publishes ``revenue_detail``, ``revenue_scores`` and ``revenue_calendar``.
    """
    return _run_scorecard(
        ScoringPlanner.open(spark, input_dir), "revenue", Outputs(spark, output_dir)
    )


def marketing_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade each requested client's marketing by level and change, and report its channel mix.

    Publishes ``marketing_detail``, ``marketing_scores`` and ``marketing_calendar``.
    """
    return _run_scorecard(
        ScoringPlanner.open(spark, input_dir), "marketing", Outputs(spark, output_dir)
    )


def cohort_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade each requested client's recent cohorts against those of earlier years.

    Publishes ``cohort_detail``, ``cohort_scores``, ``cohort_calendar`` and ``cohort_matrices``.
    """
    planner = ScoringPlanner.open(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    matrices_df = cohort.build_matrix_rows(
        planner.recent_cohorts(planner.runs("cohort"))
    )
    return _run_scorecard(
        planner,
        "cohort",
        outputs,
        lambda: outputs.publish("cohort_matrices", matrices_df),
    )


def recent_cohort_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute seven lifetime metrics for each client's latest seven cohorts.

    Returns one row per cell, and publishes ``cohort_matrices`` with one record per matrix row.
    """
    cohorts_df = cohort.recent_cohorts(Inputs(spark, input_dir).read("cohort_monthly"))
    matrices_df = Outputs(spark, output_dir).publish(
        "cohort_matrices", cohort.build_matrix_rows(cohorts_df)
    )
    return matrices_df.selectExpr("*", "posexplode(cohorts)").selectExpr(
        "client_id",
        "date(key) AS cohort_date",
        "metric",
        "pos + 1 AS column_no",
        "value",
    )


def _run_scorecard(
    planner: ScoringPlanner,
    scorecard: str,
    outputs: Outputs,
    *extra_tasks: Callable[[], object],
) -> DataFrame:
    runs_df = planner.runs(scorecard)
    detail_df, *_ = run_concurrently(
        [
            lambda: _publish_detail(planner, scorecard, runs_df, outputs),
            lambda: outputs.publish(
                f"{scorecard}_calendar", planner.calendar(scorecard, runs_df)
            ),
            *extra_tasks,
        ]
    )
    scores_df = outputs.publish(
        f"{scorecard}_scores", _compute_scores(planner, scorecard, runs_df, detail_df)
    )
    if scorecard == "revenue":
        _warn_unweighted_segments(scores_df)
    return detail_df


def _publish_detail(
    planner: ScoringPlanner, scorecard: str, runs_df: DataFrame, outputs: Outputs
) -> DataFrame:
    workbook = planner.workbook(scorecard)
    if workbook.problems:
        log.warning(
            "%s requests are rejected: %s", scorecard, ", ".join(workbook.problems)
        )
    return outputs.publish(f"{scorecard}_detail", planner.detail(scorecard, runs_df))


def _compute_scores(
    planner: ScoringPlanner, scorecard: str, runs_df: DataFrame, detail_df: DataFrame
) -> DataFrame:
    """Each run's score, and how many of its rows belong to segments without a weight."""
    weighted_segments = [
        "all",
        *(segment.name for segment in planner.workbook(scorecard).segments),
    ]
    is_unweighted = (
        ~F.col("partition").isin(weighted_segments)
        if scorecard == "revenue"
        else F.lit(False)
    )
    flagged_df = detail_df.withColumn("unweighted", is_unweighted)
    return score_runs(runs_df, flagged_df, unweighted_rows="count_if(unweighted)")


def _warn_unweighted_segments(scores_df: DataFrame) -> None:
    if run := scores_df.filter("unweighted_rows > 0").first():
        log.warning(
            "some clients, such as %r, have revenue in segments without a weight; "
            "missing_weight_audit lists them",
            run.client_id,
        )
