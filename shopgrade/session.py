"""Spark session setup and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These only affect performance, memory and display; job results are the same on a default session.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few bytes of runs expand into many graded rows, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.buffer.pageSize": "4m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str = "shopgrade", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The master and resources come from ``spark-submit``."""
    conf = SPARK_CONF | dict(conf_overrides or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def run_concurrently(actions: Iterable[Callable[[], Result]]) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    spark = SparkSession.active()
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
