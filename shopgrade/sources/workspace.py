"""Stage intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopgrade.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an application-scoped scratch folder under the cluster's shared checkpoint folder."""
    return TemporaryFolder(spark, _shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared folder.

    Writing also gives the optimizer an accurate size, which determines whether it is broadcast.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so streams do not accumulate temporary files."""
    folder = TemporaryFolder(rows.sparkSession, _shared_folder(rows.sparkSession))
    try:
        yield _written(rows, folder.path)
    finally:
        folder.discard()


@contextmanager
def staged_in_buckets(
    rows: DataFrame, buckets: int, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Like ``staged``, but write a bucketed table so Spark can group by the keys without a shuffle."""
    spark = rows.sparkSession
    table_name = f"shopgrade_staged_{uuid4().hex}"
    folder = TemporaryFolder(spark, _shared_folder(spark))
    try:
        rows.write.bucketBy(buckets, *keys).saveAsTable(
            table_name, "parquet", path=f"{folder.path}/rows"
        )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.discard()


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )
