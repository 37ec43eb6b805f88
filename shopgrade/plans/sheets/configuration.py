"""Jobs that load and validate the configuration workbooks."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.operators.tabs import typed_bands, typed_weights
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs


def config_weights_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the weight tabs of all workbooks.

    Returns every row with its validation error, if any. Publishes valid workbooks to ``weights``
    and the invalid rows of the remaining workbooks to ``rejected_weights``.
    """
    parsed_df = typed_weights(Inputs(spark, input_dir).read("config_weights"))
    _publish_valid_workbooks(parsed_df, "weights", Outputs(spark, output_dir))
    return parsed_df


def config_bands_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the grade bands of all workbooks.

    Returns every band as an interval, with its validation error, if any. Publishes valid workbooks
    to ``bands`` and the invalid rows of the remaining workbooks to ``rejected_bands``.
    """
    parsed_df = typed_bands(Inputs(spark, input_dir).read("config_bands"))
    _publish_valid_workbooks(parsed_df, "bands", Outputs(spark, output_dir))
    return parsed_df


def _publish_valid_workbooks(
    parsed_df: DataFrame, table: str, outputs: Outputs
) -> None:
    rejected_df = parsed_df.filter("problem IS NOT NULL")
    valid_df = parsed_df.join(rejected_df.select("url"), "url", "left_anti").drop(
        "problem"
    )
    outputs.publish_all(**{table: valid_df, f"rejected_{table}": rejected_df})
