"""Early-warning model for revenue score drops."""

import datetime
import logging
from collections import ChainMap
from collections.abc import Mapping
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import aliased_columns
from shopgrade.models import logistic
from shopgrade.operators.grading import score_runs
from shopgrade.plans.history.backfill import build_month_end_runs
from shopgrade.plans.scoring import ScoringPlanner, filter_runs_by_scorecard
from shopgrade.session import run_concurrently
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.workspace import materialize

log = logging.getLogger(__name__)

# Five points plus a tolerance, so rounding error cannot flag a decline of exactly five.
DROP_THRESHOLD_POINTS = 5.000001
HOLDOUT_START_DATE = datetime.date(2024, 6, 30)
VALIDATION_MONTHS = 9

_IS_SHORT_WINDOW = "left(date_field, 3) IN ('DoD', 'L3D', 'WoW')"
_POINTS_AGGREGATES = {
    "short_points": f"sum(math_eval) FILTER (WHERE {_IS_SHORT_WINDOW})",
    "long_points": f"sum(math_eval) FILTER (WHERE NOT {_IS_SHORT_WINDOW})",
    # This month's month-to-date comparisons become next month's month-over-month comparisons.
    "carried_points": (
        "sum(CASE left(date_field, 3) WHEN 'MTD' THEN math_eval WHEN 'MoM' THEN -math_eval END)"
    ),
}

# Short-window points revert to the mean. There are also calendar effects: the quarter comparison
# inflates a quarter's last month, and inflation from an empty prior year ends at 12 and 24 months.
_BASE_FEATURES = {
    "luck": "least(15, greatest(-15, coalesce(short_points - usual_short_points, 0)))"
}
_OPTIONAL_FEATURE_GROUPS = (
    {
        "volatility": "volatility",
        "carried": "least(10, greatest(-10, carried_points))",
        "above_trend": "long_points - usual_long_points",
    },
    {"quarter_end": "month(as_of) % 3 = 0", "year_end": "month(as_of) = 12"},
    {
        "first_month": "tenure = 0",
        "first_anniversary": "tenure IN (11, 12)",
        "second_anniversary": "tenure IN (23, 24)",
    },
)
_FEATURES = ChainMap(_BASE_FEATURES, *_OPTIONAL_FEATURE_GROUPS)


def score_drop_warning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_from: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the probability that each holdout score drops by more than five points next month.

    Feature selection and training use only the month ends before the holdout. Publishes the model
    as ``score_drop_model`` and its holdout metrics as ``score_drop_quality``.
    """
    scoring = ScoringPlanner.open(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    examples = materialize(
        build_score_features(scoring)
        .selectExpr(
            "*",
            f"score - {_monthly_window_expr('max(score)', 1, 1)} > {DROP_THRESHOLD_POINTS}D AS dropped",
        )
        .filter("dropped IS NOT NULL")
    )
    training = examples.filter(examples.as_of < held_out_from)
    model = outputs.publish(
        "score_drop_model", train_drop_model(training, held_out_from)
    )
    predictions = predict_drop_probability(
        examples.filter(examples.as_of >= held_out_from), model
    )
    report = outputs.publish(
        "score_drop_quality", logistic.quality(predictions, "dropped")
    )
    log.info("score drop model: %s", report.first())
    return predictions.select("client_id", "as_of", "score", "dropped", "probability")


def build_score_features(scoring: ScoringPlanner) -> DataFrame:
    """Return every month-end revenue score with its point-in-time features."""
    runs = filter_runs_by_scorecard(
        build_month_end_runs(scoring, ["revenue"]), "revenue"
    )
    month = month_number("as_of")
    return score_runs(
        runs, scoring.detail("revenue", runs), **_POINTS_AGGREGATES
    ).select(
        "*",
        *aliased_columns(
            usual_short_points=_monthly_window_expr("avg(short_points)", -12, -1),
            usual_long_points=_monthly_window_expr("avg(long_points)", -6, -1),
            volatility=_monthly_window_expr("stddev(short_points)", -12, 0),
            tenure=f"{month} - min({month}) OVER (PARTITION BY client_id)",
        ),
    )


def train_drop_model(training: DataFrame, end_date: datetime.date) -> DataFrame:
    """Select feature groups by AUC on a time-based validation split, then refit on all months."""
    is_validation = F.col("as_of") >= F.add_months(F.lit(end_date), -VALIDATION_MONTHS)

    def evaluate_features(features: Mapping[str, str]) -> float:
        model = logistic.fit(training.filter(~is_validation), features, "dropped")
        report = logistic.quality(
            predict_drop_probability(training.filter(is_validation), model), "dropped"
        )
        return report.first().area_under_roc or 0.0

    candidates = [
        ChainMap(_BASE_FEATURES, *groups)
        for count in range(len(_OPTIONAL_FEATURE_GROUPS) + 1)
        for groups in combinations(_OPTIONAL_FEATURE_GROUPS, count)
    ]
    auc_scores = run_concurrently(
        partial(evaluate_features, features) for features in candidates
    )
    return logistic.fit(
        training, candidates[auc_scores.index(max(auc_scores))], "dropped"
    )


def predict_drop_probability(score_features: DataFrame, model: DataFrame) -> DataFrame:
    """Add a stored model's drop ``probability`` to the output of ``build_score_features``."""
    return logistic.with_probability(score_features, _FEATURES, model)


def _monthly_window_expr(agg_expr: str, start_offset: int, end_offset: int) -> str:
    frame = f"RANGE BETWEEN {start_offset} FOLLOWING AND {end_offset} FOLLOWING"
    return f"{agg_expr} OVER (PARTITION BY client_id ORDER BY {month_number('as_of')} {frame})"
