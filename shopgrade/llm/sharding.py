"""Two-pass random shuffle of records into shards, using only built-in Spark functions.

The first pass assigns records to small buckets by a seeded hash. The second permutes each bucket
with Fisher-Yates. Concatenating the buckets gives a uniform permutation of all records (Sanders,
"Random Permutations on Distributed, External and Hierarchical Memory", 1998), which is split into
equal-sized shards. Each task holds consecutive buckets, so it can write its part of a shard without
another shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrade.llm.frames import is_unique_key, count_chunks
from shopgrade.operators.skew import with_running_total
from shopgrade.sources.workspace import materialize

BUCKET_ROWS = 512
BUCKET_BYTES = 8 << 20
TASK_BYTES = 64 << 20
RECORD_OVERHEAD = 16

_COPIES_PER_TASK = 10_000
_TASKS_PER_SUM = 1_024
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": f"{_TIMESTAMP_FORMAT}XXX",
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def record_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus a fixed per-record overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    size: Column | None = None,
    bucket_rows: int = BUCKET_ROWS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard sizes differ by at most one row. The order depends on the rows and the seed, not on the
    input partitioning. ``size`` is a row's size in bytes, estimated from ``text`` by default; the
    average bucket stays within both ``bucket_rows`` and ``bucket_bytes``. Keep ``bucket_rows``
    small: each record is traced through its bucket's swaps, so the cost per record grows with it.

    Every row gets a unique slot: identical texts, duplicate rows and rows with a null ``doc_id``
    are shuffled independently. If ids are not unique, numbering the duplicates costs an extra
    shuffle. All columns pass through, but existing ``shard`` and ``slot`` columns are overwritten.
    Long texts are never split across shards. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = record_size() if size is None else size
    row_count, total_bytes = rows.agg(
        F.count("*"), F.coalesce(F.sum(size), F.lit(0))
    ).first()
    num_buckets = max(
        count_chunks(row_count, bucket_rows), count_chunks(total_bytes, bucket_bytes)
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        num_buckets, max(count_chunks(total_bytes, TASK_BYTES), num_partitions)
    )

    records = rows.drop("shard", "slot")
    has_unique_ids = is_unique_key(rows, "doc_id")
    key = (
        F.col("doc_id")
        if has_unique_ids
        else F.md5(F.to_json(F.struct("*"), _TIMESTAMP_OPTIONS))
    )
    records = records.select(key.alias("key"), F.struct("*").alias("record"))

    def assign_buckets(df: DataFrame) -> DataFrame:
        numbered = (
            df.withColumn("copy", F.lit(0))
            if has_unique_ids
            else _number_duplicates(df)
        )
        return (
            numbered.withColumn("ticket", F.xxhash64(F.lit(seed), "key", "copy"))
            .withColumn("bucket", F.expr(f"pmod(ticket, {num_buckets})"))
            .withColumn("task", F.expr(f"int(bucket * {num_tasks} div {num_buckets})"))
        )

    offsets = _compute_task_offsets(assign_buckets(records.select("key")))
    index_in_task = (
        "row_number() OVER (PARTITION BY task ORDER BY bucket, ticket, key, copy) - 1"
    )
    permuted = (
        assign_buckets(records)
        .repartitionById(num_tasks, "task")
        .join(offsets.repartitionById(num_tasks, "task"), "task")
        .selectExpr("*", f"before + {index_in_task} AS at")
        .selectExpr(
            "*",
            "min(at) OVER (PARTITION BY task, bucket) AS start",
            "count(*) OVER (PARTITION BY task, bucket) AS length",
        )
        .selectExpr(
            "record", f"start + {_fisher_yates(seed, 'at - start', 'length')} AS place"
        )
    )
    shard_expr = f"(place * {shards} div {max(row_count, 1)})"
    return permuted.selectExpr(
        "record.*",
        f"int({shard_expr}) AS shard",
        f"place - ({shard_expr} * {row_count} + {shards - 1}) div {shards} AS slot",
    )


def write_shards(
    sharded: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the rows to a new directory partitioned by shard, then read them back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.save(path, file_format, partitionBy="shard")
    return sharded.sparkSession.read.load(path, file_format, sharded.schema)


def _fisher_yates(seed: int, index: str, length: str) -> str:
    """Build a SQL expression for a record's position after a Fisher-Yates shuffle of its bucket.

    Step t swaps position t with a random position from 0 to t. A record first moves at step
    ``index``, then at each later step that draws its current position. Tracing a single record
    through the swaps needs no mutable array and is deterministic across task retries.
    """

    def swap_target(step: str) -> str:
        return f"pmod(xxhash64({seed}, bucket, {step}), {step} + 1)"

    steps = f"sequence({index}, {length} - 1)"
    next_position = f"if(step = {index}, {swap_target('step')}, if({swap_target('step')} = here, step, here))"
    return f"aggregate({steps}, 0L, (here, step) -> {next_position})"


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number each row's duplicates, spreading very frequent rows across tasks to avoid skew."""
    counts = df.groupBy(*df.columns).count()
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_PER_TASK})) AS first"
    )
    chunks = chunks.filter("first = 0").union(
        chunks.filter("first > 0").repartition("key", "first")
    )
    last_index = f"least(first + {_COPIES_PER_TASK}, count) - 1"
    return chunks.selectExpr(
        *df.columns, f"explode(sequence(first, {last_index})) AS copy"
    )


def _compute_task_offsets(bucketed: DataFrame) -> DataFrame:
    """Return each task's offset: the total row count of all preceding tasks."""
    counts = materialize(bucketed.groupBy("task").count()).selectExpr(
        "*", "0 AS everyone"
    )
    totals = with_running_total(
        counts, ["everyone"], "task", f"task div {_TASKS_PER_SUM}", "count"
    )
    return totals.selectExpr("task", "running_total - count AS before")
