"""What-if analysis for evaluating trial workbooks before they go live."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import zero_if_negligible
from shopgrade.functions.expressions import create_small_table
from shopgrade.operators.grading import score_runs, exclude_dropped_to_zero
from shopgrade.operators.metrics import SCORECARDS
from shopgrade.operators.stacking import union_by_name
from shopgrade.plans.scoring import OPERATORS, RUN_KEY, ScoringPlanner
from shopgrade.sources.outputs import Outputs

log = logging.getLogger(__name__)

_SKIPPED_SCHEMA = "tree_name string, url string, problems array<string>"


def config_what_if(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore all runs with each trial workbook routed to their scorecard.

    Publishes ``trial_scores`` and ``skipped_workbooks`` without modifying the live scores.
    """
    scoring = ScoringPlanner.open(spark, input_dir)
    skipped = [
        {"tree_name": name, "url": workbook.url, "problems": workbook.problems}
        for name in SCORECARDS
        for workbook in scoring.configuration.trials(name)
        if workbook.problems
    ]
    for entry in skipped:
        log.warning(
            "skipping workbook %s: %s", entry["url"], ", ".join(entry["problems"])
        )

    live_score = (
        f"max(if(is_live, score, NULL)) OVER (PARTITION BY {', '.join(RUN_KEY)})"
    )
    trial_scores = (
        scoring.summarize(partial(_scores_by_workbook, scoring))
        .selectExpr(
            *RUN_KEY,
            "url",
            f"{live_score} AS live_score",
            "score AS trial_score",
            "is_live",
        )
        .filter("NOT is_live")
        .selectExpr(
            "* EXCEPT (is_live)",
            f"{zero_if_negligible('trial_score - live_score')} AS delta",
        )
    )
    published = Outputs(spark, output_dir).publish_all(
        trial_scores=trial_scores,
        skipped_workbooks=create_small_table(spark, skipped, _SKIPPED_SCHEMA),
    )
    return published["trial_scores"]


def _scores_by_workbook(
    scoring: ScoringPlanner, scorecard: str, runs: DataFrame
) -> DataFrame:
    """Score runs per workbook from one shared history so Spark can reuse its scan and shuffle."""
    live_workbook = scoring.workbook(scorecard)
    workbooks = [
        live_workbook,
        *(w for w in scoring.configuration.trials(scorecard) if not w.problems),
    ]
    history = scoring.history(scorecard, runs, *workbooks)
    scores = []
    for workbook in workbooks:
        detail = exclude_dropped_to_zero(
            OPERATORS[scorecard].grade(history, runs, workbook)
        )
        labels = {
            "url": F.lit(workbook.url).cast("string"),
            "is_live": F.lit(workbook is live_workbook),
        }
        scores.append(score_runs(runs, detail).withColumns(labels))
    return union_by_name(scores)
