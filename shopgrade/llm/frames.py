"""DataFrame helpers shared by the operators."""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.operators.skew import NUM_SALTS
from shopgrade.sources.workspace import materialize, staged

BROADCAST_ROWS = 500_000

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Store = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


@contextmanager
def scratch() -> Iterator[Store]:
    """Yield a function that stages DataFrames in the shared directory until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


@contextmanager
def relay(
    stage: Callable[[DataFrame], AbstractContextManager[DataFrame]] = staged,
) -> Iterator[Store]:
    """Like ``scratch``, but release each staged table as soon as the next one is written."""
    with ExitStack() as stack:

        def store(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(stage(rows))

        yield store


@contextmanager
def frugal_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle file cleanup and zstd compression to save disk space."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_DISK_CONF}
    try:
        for name, value in _LOW_DISK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``BROADCAST_ROWS`` rows.

    Larger tables are shuffled; because they are materialized, Spark can split skewed join keys.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, identity: str
) -> DataFrame:
    """Inner join on ``key``, salting by a hash of ``identity`` to spread hot keys across tasks.

    ``other`` is replicated only for the salts that actually occur with each key.
    """
    salted = rows.selectExpr("*", f"pmod(xxhash64({identity}), {NUM_SALTS}) AS salt")
    replicated = other.join(salted.select(key, "salt").distinct(), key)
    return salted.join(replicated, [key, "salt"]).drop("salt")


def look_up(
    rows: DataFrame, lookup_table: DataFrame, key: str, identity: str
) -> DataFrame:
    """Inner join with a narrow, materialized lookup table: broadcast if small, otherwise salted."""
    if lookup_table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_table), key)
    return salted_join(rows, lookup_table, key, identity)


def is_unique_key(rows: DataFrame, column: str) -> bool:
    """Return whether the column has no nulls and no duplicates."""
    key_counts = rows.select(F.col(column).alias("id")).groupBy("id").count()
    return key_counts.filter("id IS NULL OR count > 1").isEmpty()


def deduplicate_by_id(rows: DataFrame, column: str = "doc_id") -> DataFrame:
    """Drop rows with a null ID and deduplicate by ID, keeping the row whose JSON sorts last.

    Logs a warning with the number of dropped rows.
    """
    if is_unique_key(rows, column):
        return rows
    total, non_null, distinct = rows.agg(
        F.count("*"), F.count(column), F.count_distinct(column)
    ).first()
    message = "leaving out %d rows without a %s, and %d that repeat one"
    log.warning(message, total - non_null, column, non_null - distinct)
    keyed = rows.select(F.col(column).alias("id"), F.struct("*").alias("row"))
    deduped = (
        keyed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max_by("row", F.to_json("row")))
    )
    return deduped.toDF("id", "row").select("row.*")


def sample_texts(rows: DataFrame, max_bytes: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of (``label``, ``text``) with an equal byte budget per label.

    Texts are deduplicated and selected in hash order, without truncation, while they fit the
    budget. Texts over 1/16 of the budget are ordered after shorter ones so they cannot crowd them
    out. If all of a label's texts exceed the budget, one of the shortest is selected. Hashes are
    first bucketed on a log scale, so a few hundred buckets per label locate the cutoff at any
    corpus size.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({seed}, text), 2) AS draw"
    hashed = rows.filter("text != ''").selectExpr("label", "text", hash_expr)
    with scratch() as store:
        sizes = store(
            hashed.selectExpr("label", "draw", "octet_length(text) AS size").distinct()
        )
        label_budget = max(
            max_bytes // max(sizes.select("label").distinct().count(), 1), 1
        )
        size_tier = f"greatest(ceil(log2(16D * size / {label_budget})), 0)"
        bucketed = sizes.selectExpr(
            "*", f"1024 * {size_tier} + floor(16 * log2(draw + 1)) AS level"
        )
        buckets = store(
            bucketed.groupBy("label", "level")
            .agg(F.sum("size").alias("bytes"))
            .selectExpr(
                "*",
                "sum(bytes) OVER (PARTITION BY label ORDER BY level) - bytes AS used",
            )
            .filter(f"used < {label_budget}")
        )
        running_bytes = (
            "used + sum(size) OVER (PARTITION BY label, level ORDER BY draw)"
        )
        sampled_keys = materialize(
            bucketed.join(broadcast_if_small(buckets), ["label", "level"])
            .selectExpr(
                "label",
                "draw",
                f"{running_bytes} <= greatest({label_budget}, size) AS fits",
            )
            .filter("fits")
        )
    sample = hashed.join(
        broadcast_if_small(sampled_keys), ["label", "draw"], "left_semi"
    )
    return sample.select("label", "text").distinct()


def count_chunks(total: int, size: int) -> int:
    """Return the number of chunks of ``size`` needed to cover ``total``, with a minimum of one."""
    return max(1, -(-total // size))


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
