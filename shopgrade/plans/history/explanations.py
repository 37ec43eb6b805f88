"""Score explanations: top drivers of lost points, change attribution and grade distribution."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import TOLERANCE, zero_if_negligible, total
from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.plans.scoring import ScoringPlanner

TOP_SHORTFALL_COUNT = 3

_RUN_KEY = ["client_id", "as_of"]


def score_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each run's top three metrics by lost points, with their share of the total loss."""
    scoring = ScoringPlanner.open(spark, input_dir)
    return scoring.summarize(
        lambda name, runs: get_top_shortfall_metrics(scoring.metrics(name, runs))
    )


def score_change_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each score's change since the client's previous run to individual metrics."""
    scoring = ScoringPlanner.open(spark, input_dir)
    return scoring.summarize(
        lambda name, runs: compute_metric_deltas(scoring.metrics(name, runs), runs)
    )


def grade_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count overall grades per metric and window to identify overly lenient or strict bands."""
    scoring = ScoringPlanner.open(spark, input_dir)
    return scoring.summarize(
        lambda name, runs: count_grades(scoring.metrics(name, runs))
    )


def get_top_shortfall_metrics(detail: DataFrame) -> DataFrame:
    """Return the metrics with the most lost points in each run, breaking ties by metric name."""
    run_partition = "PARTITION BY client_id, as_of"
    shortfall_window = f"OVER ({run_partition} ORDER BY lost_points DESC, variable)"
    return (
        detail.groupBy(*_RUN_KEY, "variable")
        .agg(*aliased_columns(lost_points="sum(100 * weight - coalesce(math_eval, 0))"))
        .filter(f"lost_points > {TOLERANCE}")
        .selectExpr(
            "*",
            f"lag(lost_points) {shortfall_window} - lost_points > {TOLERANCE} AS is_step_down",
            f"lost_points / sum(lost_points) OVER ({run_partition}) AS share_of_loss",
        )
        .selectExpr("*", f"count_if(is_step_down) {shortfall_window} AS tier")
        .selectExpr(
            "*", f"row_number() OVER ({run_partition} ORDER BY tier, variable) AS place"
        )
        .filter(f"place <= {TOP_SHORTFALL_COUNT}")
        .select(*_RUN_KEY, "place", "variable", "lost_points", "share_of_loss")
    )


def compute_metric_deltas(detail: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each metric's points in a run with its points in the client's previous run."""
    client_window = "OVER (PARTITION BY client_id ORDER BY as_of)"
    adjacent_runs = runs.select(
        "*",
        *aliased_columns(
            before=f"lag(as_of) {client_window}", after=f"lead(as_of) {client_window}"
        ),
    )
    metric_points = detail.groupBy(*_RUN_KEY, "variable").agg(
        *aliased_columns(earned=total("math_eval"))
    )
    # Emit each run twice: as the current run, and as the baseline for the next run.
    current_row = record(
        as_of="as_of", previous_as_of="before", earlier="0D", later="earned"
    )
    baseline_row = record(
        as_of="after", previous_as_of="as_of", earlier="earned", later="0D"
    )
    return (
        metric_points.join(adjacent_runs, _RUN_KEY)
        .selectExpr(
            "client_id", "variable", f"inline(array({current_row}, {baseline_row}))"
        )
        .filter("as_of IS NOT NULL AND previous_as_of IS NOT NULL")
        .groupBy(*_RUN_KEY, "variable", "previous_as_of")
        .agg(*aliased_columns(previous_points="sum(earlier)", points="sum(later)"))
        .selectExpr("*", f"{zero_if_negligible('points - previous_points')} AS delta")
    )


def count_grades(detail: DataFrame) -> DataFrame:
    """Count occurrences of each grade per metric and window, excluding segment-level rows."""
    overall = (
        detail.filter("partition = 'all'") if "partition" in detail.columns else detail
    )
    return (
        overall.groupBy("variable", "date_field", "grade")
        .agg(
            *aliased_columns(
                runs="count(*)",
                client_count="count(DISTINCT client_id)",
                zero_base_runs="count_if(comparison_value = 0)",
            )
        )
        .selectExpr(
            "*", "runs / sum(runs) OVER (PARTITION BY variable, date_field) AS share"
        )
    )
