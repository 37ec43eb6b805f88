"""Join exploded n-grams to their count table, with both sides partitioned by n-gram hash.

Each document block is pre-aggregated into its distinct n-grams and their local ``count``, so even
a word that makes up a third of the corpus is not a hot key. The count table holds each n-gram's
``total``, which is joined back to the ``block`` and ``slot`` that the n-gram came from.

Two join strategies produce the same result. ``RowJoin`` uses one row per n-gram. ``BundleJoin``
packs all n-grams with the same source block and target partition into one much cheaper row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.llm.batches import flatten, lengths_to_offsets, run_bounds

# N-grams are keyed by a 128-bit digest, regardless of corpus size.
DIGEST = np.dtype([("high", np.uint64), ("low", np.uint64)])


class Grams(NamedTuple):
    """A subset of a block's distinct n-grams, stored as parallel arrays."""

    block: int
    digest: np.ndarray
    slot: np.ndarray
    count: np.ndarray


class RowJoin(NamedTuple):
    """Join strategy that aggregates and joins one row per n-gram in Spark SQL."""

    partitions: int
    tasks: int

    columns = "block long, digest binary, slot int, count int"

    def sent(self, ngrams: Grams) -> pa.RecordBatch:
        """Serialize a block's n-grams as one row each."""
        digests = _to_binary_cells(ngrams.digest, np.arange(len(ngrams.digest) + 1))
        block_ids = np.full(len(digests), ngrams.block)
        return pa.record_batch(
            ngrams._replace(block=block_ids, digest=digests)._asdict()
        )

    def joined(self, ngrams_df: DataFrame, least: int) -> DataFrame:
        """Join each block's n-grams to their ``total``, keeping those with ``total >= least``."""
        counts = ngrams_df.groupBy("digest").agg(F.sum("count").alias("total"))
        joined_df = ngrams_df.repartition(self.partitions, "digest").join(
            counts.hint("merge"), "digest"
        )
        return joined_df.filter(f"total >= {least}").select("block", "slot", "total")

    def received(self, matches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Extract the slots and totals from a block's joined rows."""
        return matches["slot"].to_numpy(), matches["total"].to_numpy()


class BundleJoin(NamedTuple):
    """Join strategy that shuffles n-gram bundles, then counts and joins in one sort per partition."""

    partitions: int
    tasks: int

    columns = "partition int, block long, digest binary, slot binary, count binary"

    def sent(self, ngrams: Grams) -> pa.RecordBatch:
        """Serialize a block's n-grams as one row per target partition."""
        partition_ids = ngrams.digest["low"] % self.partitions
        sort_order = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.partitions)), kind="stable"
        )
        offsets = run_bounds(partition_ids[sort_order])
        key_columns = {
            "partition": partition_ids[sort_order[offsets[:-1]]].astype(np.int32),
            "block": np.full(len(offsets) - 1, ngrams.block),
        }
        payload_columns = {
            "digest": _to_binary_cells(ngrams.digest.take(sort_order), offsets),
            "slot": _to_binary_cells(
                _delta_encode_slots(ngrams.slot[sort_order], offsets), offsets
            ),
            "count": _to_binary_cells(ngrams.count[sort_order], offsets),
        }
        return pa.record_batch(key_columns | payload_columns)

    def joined(self, ngrams_df: DataFrame, least: int) -> DataFrame:
        """Join each block's n-grams to their ``total``, keeping those with ``total >= least``."""
        partitions = ngrams_df.repartitionById(self.tasks, "partition").groupBy(
            "partition"
        )
        return partitions.applyInArrow(
            lambda bundles: _join_partition(bundles, least),
            "block long, slot binary, total binary",
        )

    def received(self, matches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode the slots and totals from a block's joined rows."""
        return (
            _delta_decode_slots(matches["slot"]),
            _from_binary_cells(matches["total"], np.int64)[0],
        )


CountJoin = RowJoin | BundleJoin


def _join_partition(bundles: pa.Table, least: int) -> pa.Table:
    digests, offsets = _from_binary_cells(bundles["digest"], DIGEST)
    codes = _factorize_digests(digests)
    count_table = np.bincount(
        codes, _from_binary_cells(bundles["count"], np.int32)[0]
    ).astype(np.int64)
    matched = np.flatnonzero(count_table[codes] >= least)
    offsets = np.searchsorted(matched, offsets)
    return pa.table(
        {
            "block": bundles["block"],
            "slot": _to_binary_cells(
                _delta_encode_slots(
                    _delta_decode_slots(bundles["slot"])[matched], offsets
                ),
                offsets,
            ),
            "total": _to_binary_cells(count_table[codes[matched]], offsets),
        }
    )


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct digest.

    The high 64 bits sort much faster and rarely collide, so full digests are only a fallback.
    """
    codes = np.unique(digests["high"], return_inverse=True)[1]
    low_by_code = np.empty(len(digests), np.uint64)
    low_by_code[codes] = digests["low"]
    if np.array_equal(low_by_code[codes], digests["low"]):
        return codes
    return np.unique(digests, return_inverse=True)[1]


def _delta_encode_slots(slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode each bundle's ascending slots for better compression."""
    previous = np.append(np.int32(0), slots)
    previous[offsets] = 0
    return slots - previous[:-1]


def _delta_decode_slots(cells: pa.ChunkedArray) -> np.ndarray:
    deltas, offsets = _from_binary_cells(cells, np.int32)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    ).astype(np.int32)


def _to_binary_cells(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into binary cells, which Spark copies in bulk instead of element by element."""
    buffers = map(pa.py_buffer, (offsets * values.itemsize, values.view(np.uint8)))
    cells = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])
    return cells.cast(pa.binary())


def _from_binary_cells(
    cells: pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(cells)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
