"""Process scorecard requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.grading import score_runs
from shopgrade.operators.merging import merge_aggregates, append_once
from shopgrade.operators.routing import ACCEPTED, UNFILTERED, route_requests
from shopgrade.operators.stacking import union_by_name
from shopgrade.plans.scoring import RUN_KEY, ScoringPlanner, build_per_scorecard
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Load, Outputs
from shopgrade.sources.workspace import staged
from shopgrade.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_AGGREGATIONS = {
    "score": "max(score)",
    "detail_rows": "max(detail_rows)",
    "requests": "sum(requests)",
    "first_request_id": "min(first_request_id)",
    "last_requested_at": "max(last_requested_at)",
}


def stream_request_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``served_scores``, scoring each run on its first request and only counting repeats.

    Detail rows are written to ``served_<scorecard>_detail``. Rejected requests and requests with
    filters are written to ``unserved_requests`` with a reason. Each batch uses the facts and
    workbooks available at processing time.
    """
    outputs = Outputs(spark, output_dir)
    scores_table = outputs.table("served_scores", "year(as_of)")

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if scores_table.has_applied(load):
            return
        planner = ScoringPlanner.open(spark, input_dir)
        routed_df = route_requests(batch_df, planner.configuration)
        append_once(
            outputs.table("unserved_requests"), _get_unserved_requests(routed_df), load
        )
        requested_runs_df = routed_df.filter(UNFILTERED).select(
            *RUN_KEY,
            *aliased_columns(
                requests="1L",
                first_request_id="request_id",
                last_requested_at="requested_at",
            ),
        )
        unscored_df = requested_runs_df.select(*RUN_KEY).distinct()
        if scores_table.exists:
            unscored_df = unscored_df.join(
                scores_table.read(), list(RUN_KEY), "left_anti"
            )

        def write_detail_and_score(scorecard: str, runs_df: DataFrame) -> DataFrame:
            detail_table = outputs.table(f"served_{scorecard}_detail")
            append_once(detail_table, planner.detail(scorecard, runs_df), load)
            return score_runs(runs_df, detail_table.read_last_write())

        with staged(unscored_df) as new_runs_df:
            # Commit last so a retried batch identifies the same runs as unscored.
            merge_aggregates(
                scores_table,
                union_by_name(
                    [
                        requested_runs_df,
                        build_per_scorecard(new_runs_df, write_detail_and_score),
                    ]
                ),
                RUN_KEY,
                _AGGREGATIONS,
                load,
            )

    requests_df = Inputs(spark, input_dir).stream("run_requests", pace.files_per_batch)
    return run_stream(
        "served_scores", requests_df, process_batch, scores_table, outputs, pace
    )


def _get_unserved_requests(routed_df: DataFrame) -> DataFrame:
    unserved_df = routed_df.filter(f"NOT ({UNFILTERED})")
    return unserved_df.selectExpr("*", f"if({ACCEPTED}, 'filtered', status) AS reason")
