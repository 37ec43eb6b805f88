"""Backfills of month-end and daily score history for every client."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import total
from shopgrade.functions.expressions import aliased_columns
from shopgrade.functions.grades import MIN_PASSING_POINTS
from shopgrade.operators import marketing
from shopgrade.operators.calendar import with_windows
from shopgrade.operators.grading import DROPPED_TO_ZERO, score_runs
from shopgrade.operators.ledger import PrefixSumTable
from shopgrade.operators.metrics import SCORECARDS, compare_metrics
from shopgrade.operators.stacking import union_by_name, union_with_label
from shopgrade.operators.weights import fit_marketing_metrics
from shopgrade.plans.history.staleness import (
    compute_monthly_fingerprints,
    with_fingerprint,
)
from shopgrade.plans.scoring import (
    FEEDS_BY_SCORECARD,
    RUN_KEY,
    ScorecardBuilder,
    ScoringPlanner,
)
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.workspace import materialize

# Each batch scans the facts once regardless of its size, so the default batch size is large.
MONTHS_PER_BATCH = 48

_DATE_COLUMN_BY_SCORECARD = {
    "revenue": "order_date",
    "marketing": "order_date",
    "cohort": "activity_month",
}


def month_end_score_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rerun: Collection[datetime.date] = (),
    months_per_step: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Score every client on every scorecard at the end of each month in which it has facts.

    Publishes ``score_history`` partitioned by ``as_of``, committing after each batch. Each score is
    stored with a fingerprint of its inputs, and is recomputed only if the fingerprint changes or
    its month is listed in ``rerun``. An interrupted job therefore resumes from its last commit. A
    later job matches a full recompute, but scores only the runs affected by new facts.
    """
    planner = ScoringPlanner.open(spark, input_dir)
    history = Outputs(spark, output_dir).table("score_history", "as_of")
    fingerprints_df = compute_monthly_fingerprints(planner)
    primary_feeds = [
        FEEDS_BY_SCORECARD[name][0]
        for name in SCORECARDS
        if not planner.workbook(name).problems
    ]
    dated_df = fingerprints_df.filter(fingerprints_df.feed.isin(primary_feeds)).filter(
        "as_of IS NOT NULL"
    )
    pending_df = materialize(
        with_fingerprint(planner, dated_df.select(*RUN_KEY).distinct(), fingerprints_df)
    )
    unchanged_dfs, obsolete_dfs = [], []
    if history.exists:
        existing_df = history.read()
        unchanged_dfs = [
            existing_df.filter(~existing_df.as_of.isin(*rerun)).join(
                pending_df, pending_df.columns, "left_semi"
            )
        ]
        obsolete_dfs = [existing_df.join(pending_df, list(RUN_KEY), "left_anti")]
        pending_df = materialize(
            pending_df.join(*unchanged_dfs, pending_df.columns, "left_anti")
        )

    scorecard_months = (
        union_by_name([pending_df, *obsolete_dfs])
        .select("tree_name", history.partition_name)
        .distinct()
        .collect()
    )
    months = sorted({month for _, month in scorecard_months})
    batches = [
        months[i : i + months_per_step] for i in range(0, len(months), months_per_step)
    ]
    if not batches and not history.exists:
        batches = [[]]
    for batch in batches:
        in_batch = history.partition_name.isin(batch)
        scorecards = {
            name for name, month in scorecard_months if month in batch
        } or SCORECARDS
        scores_df = compute_month_end_scores(
            planner, pending_df.filter(in_batch), planner.detail, scorecards
        )
        history.write(
            union_by_name([scores_df, *unchanged_dfs]).filter(in_batch), replacing=batch
        )
    return history.read().drop("fingerprint")


def daily_marketing_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each client's marketing score and failing weight for every day it has data.

    Run dates come from the prefix sum table, so the facts are read only once. Grading is
    partitioned by client and quarter of the year to spread each client across tasks.
    """
    planner = ScoringPlanner.open(spark, input_dir)
    workbook = planner.workbook("marketing")
    feeds = planner.inputs.read_all(["marketing_facts", "traffic_daily"]).values()
    prefix_sums = PrefixSumTable.build(
        marketing.build_daily_counters(*feeds, workbook.sums)
    )
    quarters_expr = "transform(sequence(1, 4), q -> filter(entries.order_date, day -> quarter(day) = q))"
    # Each day fans out to over 100 graded rows, so sizing by input would give too few partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs_df = (
        fit_marketing_metrics(prefix_sums.rows, workbook)
        .selectExpr("*", f"posexplode({quarters_expr}) AS (quarter, days)")
        .repartition(num_partitions, "client_id", "quarter")
        .selectExpr("*", "explode(days) AS as_of")
    )
    if not (workbook.windows and workbook.formulas):
        zero_cols = aliased_columns(
            score="0D", total_weight="0D", failing_weight="0D", metric_rows="0L"
        )
        return runs_df.filter(str(not workbook.problems)).select(
            "client_id", "as_of", *zero_cols
        )

    # Keep the first window even if it has no facts, so that every day has an output row.
    periods_df = prefix_sums.look_up(with_windows(runs_df, workbook.windows))
    periods_df = periods_df.filter("has_facts OR window_no = 0")
    metrics_df = compare_metrics(periods_df, workbook.formulas, prefix_sums.ticks)
    return (
        marketing.with_blended_grade(
            marketing.with_weight(metrics_df, workbook), workbook
        )
        .selectExpr(
            "*", f"if(has_facts AND NOT ({DROPPED_TO_ZERO}), weight, NULL) AS counted"
        )
        .groupBy("client_id", "as_of")
        .agg(
            *aliased_columns(
                score=total("counted * points"),
                total_weight=total("counted"),
                failing_weight=total(
                    f"if(points < {MIN_PASSING_POINTS}D, counted, NULL)"
                ),
                metric_rows="count(counted)",
            )
        )
    )


def build_month_end_runs(
    planner: ScoringPlanner, scorecards: Sequence[str] = SCORECARDS
) -> DataFrame:
    """Build one run for each scorecard, client and month that has facts."""
    runs_by_scorecard = {
        name: _runs_from_facts(
            planner, name, f"last_day({_DATE_COLUMN_BY_SCORECARD[name]})"
        )
        for name in scorecards
    }
    return materialize(union_with_label("tree_name", runs_by_scorecard))


def compute_month_end_scores(
    planner: ScoringPlanner,
    runs_df: DataFrame,
    build_detail: ScorecardBuilder,
    scorecards: Collection[str] = SCORECARDS,
) -> DataFrame:
    """Compute each run's score, graded weight and row count from the ``build_detail`` output."""
    graded_weight_expr = "sum(weight) FILTER (WHERE math_eval IS NOT NULL)"
    scores_df = planner.summarize(
        lambda name, scorecard_runs_df: score_runs(
            scorecard_runs_df,
            build_detail(name, scorecard_runs_df),
            graded_weight=graded_weight_expr,
        ),
        runs_df,
        scorecards,
    )
    return scores_df.select(*runs_df.columns, "score", "graded_weight", "detail_rows")


def _runs_from_facts(
    planner: ScoringPlanner, scorecard: str, as_of_expr: str
) -> DataFrame:
    facts_df = planner.inputs.read(FEEDS_BY_SCORECARD[scorecard][0])
    runs_df = (
        facts_df.selectExpr("client_id", f"{as_of_expr} AS as_of")
        .filter("as_of IS NOT NULL")
        .distinct()
    )
    return runs_df.filter("false") if planner.workbook(scorecard).problems else runs_df
