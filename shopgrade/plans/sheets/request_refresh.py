"""Incrementally refresh the published scores from new downloads of a request tab."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions import cells
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.merging import NUM_BUCKETS
from shopgrade.plans.history.refresh import refresh_scores
from shopgrade.plans.scoring import RUN_KEY, ScoringPlanner
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.request_sheets import (
    REQUIRED_COLUMNS,
    get_changes_since,
    get_latest_load_number,
    load_requests,
)

_CHANGE_TYPES = ("kept", "added", "removed")


def refresh_requests(
    spark: SparkSession,
    input_dir: str,
    download_dir: str,
    output_dir: str,
    buckets: int = NUM_BUCKETS,
    tab: str | None = None,
) -> DataFrame:
    """Load the requests in ``download_dir`` and sync the published scores with their runs.

    The output directory stores the tables written by ``load_requests`` and ``refresh_scores``.
    Only new or stale runs are scored, and runs that are no longer requested are deleted. Returns
    the number of requests this load kept, added and removed, plus the current score, per raw
    client, date and scorecard value. Each table is updated atomically, so the job is safe to rerun
    after an interruption. ``tab`` names the tab to overwrite if the file names do not identify it.
    """
    outputs = Outputs(spark, output_dir)
    previous_load_number = get_latest_load_number(outputs)
    requests_df = load_requests(outputs, download_dir, tab)
    planner = ScoringPlanner(
        Inputs(spark, input_dir).with_table("run_requests", requests_df)
    )
    scores_df = refresh_scores(planner, planner.requested, outputs, buckets)
    return (
        get_changes_since(outputs, previous_load_number)
        .groupBy(*REQUIRED_COLUMNS)
        .agg(
            *aliased_columns(
                **{change: f"count_if(change = '{change}')" for change in _CHANGE_TYPES}
            )
        )
        .selectExpr("*", f"{cells.date('input_date')} AS as_of")
        .join(scores_df.select(*RUN_KEY, "score"), list(RUN_KEY), "left")
        .select(*REQUIRED_COLUMNS, "as_of", *_CHANGE_TYPES, "score")
    )
