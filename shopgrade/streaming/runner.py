"""Run streaming queries that write to published tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shopgrade.sources.outputs import Load, Outputs, Table
from shopgrade.sources.streams import extract_schema_error


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    With an ``interval`` such as '5 minutes', the stream runs until stopped. Without one, it
    processes all available files and terminates.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Load], None],
    result_table: Table,
    outputs: Outputs,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch of new or updated rows and return the result table.

    On restart, Spark replays the last batch with the same ``Load``, so ``process_batch`` must either
    be idempotent or skip loads that have already been applied to a table.
    """
    empty_df = outputs.spark.read.schema(stream_df.schema).parquet().filter("false")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch belongs to the stream's session, where adaptive query execution may be disabled.
        # The union moves it to the caller's session, so merges get skew handling and well-sized files.
        process_batch(empty_df.union(batch_df), Load(name, batch_id))

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{outputs.folder}/checkpoints/{name}")
        .trigger(**trigger_options)
        .foreachBatch(on_batch)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if schema_error := extract_schema_error(exc):
            raise schema_error from exc
        raise
    finally:
        query.stop()
    if not result_table.exists:
        process_batch(empty_df, Load("no files yet"))
    return result_table.read()
