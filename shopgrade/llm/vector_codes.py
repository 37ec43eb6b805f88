"""Product quantization to one byte per subvector, with codebooks fitted by Lloyd's k-means.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its position's codebook (Jégou et al., "Product Quantization for Nearest Neighbor
Search", 2011).

The codebooks are fitted on all vectors. Subvectors are stored in a table bucketed by (position,
entry, salt), so partial sums need no shuffle and each iteration shuffles only the subvectors whose
assignment changes. Salting spreads a large cluster across buckets to avoid skew. All arithmetic is
on integers, so the result does not depend on the partitioning.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.expressions import nested_literal, aliased_columns
from shopgrade.llm.frames import (
    deduplicate_by_id,
    count_chunks,
    relay,
    shuffle_partitions,
)
from shopgrade.sources.workspace import staged_in_buckets

MEMBERS_PER_BUCKET = 2_000_000
MAX_ENTRIES = 256

PARTITION_KEYS = ("position", "entry", "salt")

# Integer array indexed by (subvector position, codebook entry, dimension).
Codebooks = np.ndarray

_CODEBOOKS_TYPE = "array<array<array<int>>>"
_INT32 = np.iinfo(np.int32)
_INT64 = np.iinfo(np.int64)
_EXACT_IN_DOUBLES = 2**53


def integer_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    scale: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``id``, the ``vector`` quantized as ``floor(scale * x)``, and any ``extra_columns``.

    Vectors that are null or contain a null, NaN or infinite component are dropped. Components are
    clamped to the int32 range. Rows with a null id are dropped, and the rest are deduplicated by
    id. Other columns are ignored.
    """
    finite = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        *extra_columns,
    ).filter("forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    component = f"int(floor(least(greatest({scale} * x, {_INT32.min}), {_INT32.max})))"
    scaled = F.expr(f"transform(vector, x -> {component})")
    return deduplicate_by_id(finite.withColumn("vector", scaled), "id")


def fit_codebooks(
    vectors: DataFrame, parts: int = 4, entries: int = MAX_ENTRIES, rounds: int = 4
) -> Codebooks:
    """Fit one codebook for each of the ``parts`` equal-width subvectors of ``integer_vectors``.

    Centroids are initialized from the vectors with the lowest ids, so ``entries`` is capped at the
    vector count and empty input yields empty codebooks. Each iteration assigns every subvector to
    its nearest centroid, breaking ties by lowest index, then updates each centroid to the floor of
    its cluster's mean. Empty clusters keep their centroid. Identical vectors count separately.
    All vectors are zero-padded to the smallest common length divisible by ``parts``.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"codebooks need at least one part, and 1 to {MAX_ENTRIES} entries"
        )
    vectors = vectors.select("id", "vector")
    num_vectors, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = count_chunks(max_length or 0, parts)
    seed_vectors = (
        vectors.sort("id").limit(entries).toArrow()["vector"].combine_chunks()
    )
    codebooks = _split_subvectors(seed_vectors, parts, width).swapaxes(0, 1)
    if not num_vectors:
        return codebooks

    buckets = max(
        count_chunks(num_vectors * parts, MEMBERS_PER_BUCKET),
        shuffle_partitions(vectors),
    )
    slices = ", ".join(
        f"slice(vector, {position * width + 1}, {width})" for position in range(parts)
    )
    members = vectors.selectExpr(
        f"posexplode(array({slices})) AS (position, part)",
        "-1 AS entry",
        f"int(pmod(xxhash64(id), {buckets})) AS salt",
    )
    with relay(
        partial(staged_in_buckets, buckets=buckets, keys=PARTITION_KEYS)
    ) as stage:
        for _ in range(rounds):
            # Persist so that unchanged and reassigned rows share one nearest-centroid search.
            # Lost blocks are recomputed from the table.
            assigned = with_nearest(members, codebooks).persist(StorageLevel.DISK_ONLY)
            try:
                members = stage(reassign_members(assigned, buckets))
            finally:
                assigned.unpersist()
            codebooks = _update_centroids(
                codebooks, entry_totals(members, width).toArrow()
            )
    return codebooks


def with_nearest(members: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the index of each subvector's ``nearest`` centroid, without a shuffle."""
    return members.mapInArrow(
        partial(_assign, codebooks), f"{members.schema.toDDL()}, nearest int"
    )


def reassign_members(assigned: DataFrame, buckets: int) -> DataFrame:
    """Reassign each subvector to its ``nearest`` centroid, shuffling only the rows that change."""
    members = assigned.selectExpr(
        "position", "part", "nearest AS entry", "salt", "nearest != entry AS moves"
    )
    reassigned = members.filter("moves").repartition(buckets, *PARTITION_KEYS)
    return members.filter("NOT moves").union(reassigned).drop("moves")


def entry_totals(members: DataFrame, width: int) -> DataFrame:
    """Return each cluster's ``members`` count and component ``sums``, pre-aggregating by salt."""
    sums = {f"sum_{dim}": f"sum(coalesce(get(part, {dim}), 0))" for dim in range(width)}
    final_sums = ", ".join(f"sum({name})" for name in sums)
    return (
        members.groupBy(*PARTITION_KEYS)
        .agg(*aliased_columns(members="count(*)", **sums))
        .groupBy("position", "entry")
        .agg(*aliased_columns(members="sum(members)", sums=f"array({final_sums})"))
    )


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace each ``vector`` with its ``code`` (one byte per subvector) and squared ``error``.

    Requires no shuffle. Existing ``code`` and ``error`` columns are overwritten; other columns pass
    through. Ties are broken by lowest index. ``error`` is null if it overflows int64. Short vectors
    are zero-padded, and vectors longer than the codebooks were fitted for raise an error.
    """
    input_df = vectors.drop("code", "error")
    schema = input_df.drop("vector").schema.add("code", "binary").add("error", "long")
    return input_df.mapInArrow(partial(_encode, codebooks), schema)


def decode(codebooks: Codebooks, code: Column | str = "code") -> Column:
    """Reconstruct an integer vector from its code."""
    codebooks_literal = nested_literal(codebooks.tolist(), _CODEBOOKS_TYPE)

    def get_centroid(book: Column, position: Column) -> Column:
        return book[
            F.conv(F.hex(F.substring(code, position + 1, 1)), 16, 10).cast("int")
        ]

    return F.flatten(F.transform(codebooks_literal, get_centroid))


def write_compressed(vectors: DataFrame, codebooks: Codebooks, path: str) -> None:
    """Encode the vectors and write them to a new directory along with their codebooks.

    The codebooks are written last, so their presence marks the output as complete.
    """
    encode(vectors, codebooks).write.parquet(f"{path}/codes")
    codebooks_literal = nested_literal(codebooks.tolist(), _CODEBOOKS_TYPE).alias(
        "codebooks"
    )
    vectors.sparkSession.range(0, 1, 1, 1).select(codebooks_literal).write.parquet(
        f"{path}/codebooks"
    )


def read_compressed(spark: SparkSession, path: str) -> tuple[DataFrame, Codebooks]:
    """Read ``write_compressed`` output: the rows with a decoded ``vector``, and the codebooks.

    The codebooks can be reused to encode new vectors with compatible codes.
    """
    codebooks = np.array(
        spark.read.parquet(f"{path}/codebooks").first().codebooks, np.int64
    )
    return (
        spark.read.parquet(f"{path}/codes").withColumn("vector", decode(codebooks)),
        codebooks,
    )


def _update_centroids(codebooks: Codebooks, totals: pa.Table) -> Codebooks:
    position, entry, counts = (
        totals[c].to_numpy() for c in ("position", "entry", "members")
    )
    sums = totals["sums"].combine_chunks().flatten().to_numpy().reshape(len(totals), -1)
    updated = codebooks.copy()
    updated[position, entry] = sums // counts[:, None]
    return updated


def _split_subvectors(vectors: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Zero-pad the vectors and reshape them to ``(len(vectors), parts, width)``."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > parts * width:
        raise ValueError(
            f"a vector is longer than the {parts * width} components of the codebooks"
        )
    padded = np.zeros((len(vectors), parts * width), np.int64)
    padded[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return padded.reshape(len(vectors), parts, width)


def _nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index and squared distance (a Python integer).

    Uses doubles for speed while the sums stay exact, and arbitrary-precision integers otherwise.
    """
    max_diff = int(np.abs(parts).max(initial=0) + np.abs(book).max())
    dtype = float if max_diff**2 * book.shape[1] < _EXACT_IN_DOUBLES else object
    parts = parts.astype(dtype)
    book = book.astype(dtype)
    nearest = ((book * book).sum(axis=1) - parts @ (2 * book.T)).argmin(axis=1)
    distances = ((parts - book[nearest]) ** 2).sum(axis=1)
    return nearest, (
        distances if dtype is object else distances.astype(np.int64).astype(object)
    )


def _assign(
    codebooks: Codebooks, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subvectors = _split_subvectors(batch["part"], 1, codebooks.shape[2])[:, 0]
        positions = batch["position"].to_numpy()
        nearest = np.zeros(len(batch), np.int32)
        for position, book in enumerate(codebooks):
            mask = positions == position
            nearest[mask], _ = _nearest(subvectors[mask], book)
        yield batch.append_column("nearest", pa.array(nearest))


def _encode(
    codebooks: Codebooks, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subvectors = _split_subvectors(
            batch["vector"], len(codebooks), codebooks.shape[2]
        ).swapaxes(0, 1)
        indices, distances = zip(*map(_nearest, subvectors, codebooks), strict=True)
        codes = [code.tobytes() for code in np.column_stack(indices).astype(np.uint8)]
        errors = [error if error <= _INT64.max else None for error in sum(distances)]
        encoded = batch.drop_columns("vector").append_column(
            "code", pa.array(codes, pa.binary())
        )
        yield encoded.append_column("error", pa.array(errors, pa.int64()))
