"""Jobs that route scorecard requests and expand their dates into calendars."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions import cells
from shopgrade.operators.calendar import BOUND_COLUMNS, with_windows
from shopgrade.operators.routing import ACCEPTED, REJECTED
from shopgrade.plans.scoring import ScoringPlanner, build_per_scorecard
from shopgrade.session import run_concurrently
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs


def request_routing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each request's date and workbook, and assign a status with any rejection reason.

    Publishes ``accepted_requests``, partitioned by scorecard, and ``rejected_requests``.
    """
    requests_df = ScoringPlanner.open(spark, input_dir).requests
    outputs = Outputs(spark, output_dir)
    accepted_table = outputs.table("accepted_requests", "tree_name")
    run_concurrently(
        [
            lambda: accepted_table.replace(requests_df.filter(ACCEPTED)),
            lambda: outputs.publish("rejected_requests", requests_df.filter(REJECTED)),
        ]
    )
    return requests_df.select(
        "request_id", "client_id", "tree_name", "as_of", "url", "filtered", "status"
    )


def comparison_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand every parseable request date into all 23 windows."""
    requests_df = Inputs(spark, input_dir).read("run_requests")
    raw_dates_df = requests_df.select("input_date").distinct()
    dates_df = (
        raw_dates_df.selectExpr(f"{cells.date('input_date')} AS as_of")
        .distinct()
        .dropna()
    )
    return with_windows(dates_df).select("as_of", "date_field", *BOUND_COLUMNS)


def run_calendar(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``calendars``: the date ranges that each requested run is graded on."""
    planner = ScoringPlanner.open(spark, input_dir)
    calendars_df = build_per_scorecard(planner.requested, planner.calendar)
    return Outputs(spark, output_dir).publish("calendars", calendars_df)
