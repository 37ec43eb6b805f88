"""Learn metric and window weights from clients' subsequent revenue growth."""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from shopgrade.functions import kernels
from shopgrade.functions.arithmetic import total
from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import aliased_columns, create_small_table
from shopgrade.models.matrices import sum_over_rows
from shopgrade.operators.grading import score_runs
from shopgrade.operators.metrics import SCORECARDS
from shopgrade.operators.tabs import METRIC_TAB, WINDOW_TAB
from shopgrade.operators.workbooks import Workbook
from shopgrade.plans.history.backfill import build_month_end_runs
from shopgrade.plans.scoring import ScoringPlanner, filter_runs_by_scorecard
from shopgrade.session import run_concurrently
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.workspace import materialize

OUTCOME_MONTHS = 3
HELD_OUT_MONTHS = 6

# Regularization strength towards the manual weights, in correlation per nat of divergence.
_REGULARIZATION = 0.02
_STEPS = 500
_MIN_VARIANCE = 1e-9

_PROPOSAL_SCHEMA = """tree_name string, tab string, name string, hand_weight double, learned_weight double,
    training_examples bigint, held_out_examples bigint,
    hand_correlation double, learned_correlation double"""


def learned_metric_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose weights whose month-end scores best correlate with next-quarter revenue growth.

    Growth is year over year. Returns one row per scorecard and metric or window, with weights
    normalized within each tab. Each row also reports the score-growth correlation on a holdout of
    the latest six month ends, for both the manual and the learned weights. Learned weights are
    evaluated as if pasted into the workbook, leaving its long-term tab unchanged. Publishes the
    result as ``proposed_weights``.
    """
    scoring = ScoringPlanner.open(spark, input_dir)
    runs, outcomes = run_concurrently(
        [
            lambda: build_month_end_runs(scoring),
            lambda: materialize(
                _compute_outcomes(scoring.inputs.read("revenue_facts"))
            ),
        ]
    )
    examples = runs.join(outcomes, ["client_id", "as_of"])
    proposals = run_concurrently(
        partial(_propose_weights, scoring, name, examples) for name in SCORECARDS
    )
    proposals_df = create_small_table(
        spark, [row for proposal in proposals for row in proposal], _PROPOSAL_SCHEMA
    )
    return Outputs(spark, output_dir).publish("proposed_weights", proposals_df)


def _compute_outcomes(facts: DataFrame) -> DataFrame:
    """Compute bounded year-over-year growth for the quarter after each month end.

    Training outcome periods end before the holdout periods begin, to avoid leakage.
    """
    last_month = facts.selectExpr(f"{month_number('max(order_date)')}").first()[0] or 0
    last_example_month = last_month - OUTCOME_MONTHS
    holdout_start = last_example_month - HELD_OUT_MONTHS + 1

    def quarter_revenue_expr(offset: int) -> str:
        frame = f"RANGE BETWEEN {offset} FOLLOWING AND {offset + OUTCOME_MONTHS - 1} FOLLOWING"
        return f"sum(revenue) OVER (PARTITION BY client_id ORDER BY month {frame})"

    return (
        facts.filter("order_date IS NOT NULL")
        .groupBy("client_id", *aliased_columns(as_of="last_day(order_date)"))
        .agg(*aliased_columns(revenue=f"double({total('order_revenue')})"))
        .selectExpr("*", f"{month_number('as_of')} AS month")
        .selectExpr(
            "*",
            f"{quarter_revenue_expr(1)} AS later",
            f"{quarter_revenue_expr(1 - 12)} AS earlier",
        )
        .filter(f"later > 0 AND earlier > 0 AND month <= {last_example_month}")
        .filter(
            f"month >= {holdout_start} OR month <= {holdout_start - OUTCOME_MONTHS}"
        )
        .selectExpr(
            "client_id",
            "as_of",
            "(later - earlier) / (later + earlier) AS outcome",
            f"month >= {holdout_start} AS held_out",
        )
    )


def _propose_weights(
    scoring: ScoringPlanner, scorecard: str, examples: DataFrame
) -> list[dict]:
    workbook = scoring.workbook(scorecard)
    if not (workbook.metrics and workbook.windows):
        return []
    runs = filter_runs_by_scorecard(examples, scorecard)
    moments = _cell_moments(scoring, scorecard, workbook, runs.filter("NOT held_out"))
    manual = _normalize_weights(
        [m.weight for m in workbook.metrics]
    ), _normalize_weights(list(workbook.windows.values()))
    learned = _optimize_weights(_covariance(moments), workbook, *manual)
    proposed_workbook = replace(
        workbook,
        metrics=tuple(
            m._replace(weight=w) for m, w in zip(workbook.metrics, learned[0].tolist())
        ),
        windows=dict(zip(workbook.windows, learned[1].tolist(), strict=True)),
    )
    manual_eval, learned_eval = run_concurrently(
        partial(
            _evaluate_workbook, scoring, scorecard, candidate, runs.filter("held_out")
        )
        for candidate in (workbook, proposed_workbook)
    )
    summary = {
        "tree_name": scorecard,
        "training_examples": int(moments[-1, -1]),
        "held_out_examples": learned_eval.examples,
        "hand_correlation": manual_eval.correlation,
        "learned_correlation": learned_eval.correlation,
    }
    tabs = {METRIC_TAB: workbook.formulas, WINDOW_TAB: workbook.windows}
    return [
        summary
        | {
            "tab": tab,
            "name": name,
            "hand_weight": manual_weight,
            "learned_weight": learned_weight,
        }
        for (tab, names), *weights in zip(tabs.items(), manual, learned, strict=True)
        for name, manual_weight, learned_weight in zip(names, *weights, strict=True)
    ]


def _evaluate_workbook(
    scoring: ScoringPlanner, scorecard: str, workbook: Workbook, runs: DataFrame
) -> Row:
    """Score runs with a workbook and return the run count and score-outcome correlation."""
    scores = score_runs(runs, scoring.metrics(scorecard, runs, workbook))
    has_variance = f"least(var_pop(score), var_pop(outcome)) >= {_MIN_VARIANCE}"
    correlation = "covar_pop(score, outcome) / sqrt(var_pop(score) * var_pop(outcome))"
    aggs = aliased_columns(
        examples="count(*)", correlation=f"if({has_variance}, {correlation}, NULL)"
    )
    return scores.agg(*aggs).first()


def _cell_moments(
    scoring: ScoringPlanner, scorecard: str, workbook: Workbook, runs: DataFrame
):
    """Compute the second-moment matrix of the (metric, window) cell points and the outcome.

    Scores are linear in the cell points, so the moments are sufficient for fitting. The metric
    catalogue and calendar limit the number of cells to a few hundred, regardless of data volume.
    """
    uniform_workbook = replace(
        workbook,
        metrics=tuple(
            m._replace(weight=1 / len(workbook.metrics)) for m in workbook.metrics
        ),
        windows=dict.fromkeys(workbook.windows, 1.0),
        long_term={},
    )
    metric_index = f"find_in_set(variable, '{','.join(workbook.formulas)}') - 1"
    window_index = f"find_in_set(date_field, '{','.join(workbook.windows)}') - 1"
    vectors = (
        scoring.metrics(scorecard, runs, uniform_workbook)
        .groupBy(
            *runs.columns,
            *aliased_columns(
                cell=f"({metric_index}) * {len(workbook.windows)} + {window_index}"
            ),
        )
        .agg(*aliased_columns(points=total("math_eval")))
        .groupBy(*runs.columns)
        .agg(*aliased_columns(vector="collect_list(struct(cell, points))"))
        .selectExpr("outcome", "vector.cell AS cells", "vector.points")
    )
    num_cells = len(workbook.metrics) * len(workbook.windows)
    return sum_over_rows(
        vectors,
        partial(kernels.second_moments, num_cells),
        (num_cells + 2, num_cells + 2),
    )


def _normalize_weights(weights: list[float]) -> np.ndarray:
    clipped = np.clip(weights, 1e-6, None)
    return clipped / clipped.sum()


def _covariance(moments: np.ndarray) -> np.ndarray:
    means = moments / max(moments[-1, -1], 1)
    return (means - np.outer(means[-1], means[-1]))[:-1, :-1]


def _gradient(covariance: np.ndarray, cell_weights: np.ndarray) -> np.ndarray:
    """Return the gradient of the score-outcome correlation with respect to the cell weights."""
    score_cov = covariance[:-1, :-1] @ cell_weights
    outcome_cov = covariance[:-1, -1]
    score_variance = cell_weights @ score_cov
    outcome_variance = covariance[-1, -1]
    if min(score_variance, outcome_variance) < _MIN_VARIANCE:
        return np.zeros_like(cell_weights)
    explained_cov = cell_weights @ outcome_cov / score_variance * score_cov
    return (outcome_cov - explained_cov) / np.sqrt(score_variance * outcome_variance)


def _optimize_weights(
    covariance: np.ndarray,
    workbook: Workbook,
    metric_prior: np.ndarray,
    window_prior: np.ndarray,
):
    """Fit weights by exponentiated gradient ascent, which keeps both sets positive and normalized.

    Long-term metrics have fixed window weights, so only the other metrics update the shared ones.
    """
    overrides = [workbook.long_term.get(name, {}) for name in workbook.formulas]
    fixed_weights = np.array(
        [
            [override.get(window, 0) for window in workbook.windows]
            for override in overrides
        ]
    )
    uses_shared = np.array([not override for override in overrides])
    metric_weights = metric_prior
    window_weights = window_prior
    for _ in range(_STEPS):
        grid = fixed_weights + np.outer(uses_shared, window_weights)
        gradient = _gradient(
            covariance, (metric_weights[:, None] * grid).ravel()
        ).reshape(grid.shape)
        metric_grad = (gradient * grid).sum(axis=1)
        window_grad = metric_weights * uses_shared @ gradient
        metric_weights = _normalize_weights(
            metric_weights
            * np.exp(metric_grad)
            * (metric_prior / metric_weights) ** _REGULARIZATION
        )
        window_weights = _normalize_weights(
            window_weights
            * np.exp(window_grad)
            * (window_prior / window_weights) ** _REGULARIZATION
        )
    return metric_weights, window_weights
