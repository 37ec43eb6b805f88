"""Benchmark contamination detection using a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document can contain the window only if it contains the window's prefix (Chaudhuri et al.,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006), and for full containment that
prefix is the single rarest shingle. Documents are joined on that shingle, candidates are pruned by
length and position filters, and the remaining matches are verified word by word.

A fixed-size Bloom filter drops non-matching shingles before the shuffle. Only the filter is
broadcast, so the benchmark can be arbitrarily large. Joins are salted by document ID, so an item
that appears in every document does not become a hot key.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.expressions import aliased_columns
from shopgrade.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    slice_batches,
    count_values,
)
from shopgrade.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    salted_join,
    scratch,
)
from shopgrade.llm.words import NOT_ALPHANUMERIC, Words, split_words
from shopgrade.sources.workspace import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
CONTAMINATED_PERCENT = 5

# The Bloom filter uses 64 bits per shingle, capped at this many 64-bit cells. Beyond the cap, the
# false positive rate increases.
MAX_FILTER_CELLS = 1 << 22

_ROWS_PER_BATCH = 20_000


class _ShingleBloomFilter(NamedTuple):
    """Blocked Bloom filter (two bits in one cell per shingle) and the shingle widths it covers."""

    widths: list[int]
    cells: np.ndarray

    def passing(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of last-word indices and hashes for shingles that may be in the set."""
        grams = words.grams(max(self.widths, default=1))
        positions = words.positions()
        for width in self.widths:
            hashes = grams[width - 1].view(np.int64)
            cell = self.cells[(hashes >> 12) & (len(self.cells) - 1)]
            last_idx = np.flatnonzero(
                (cell >> (hashes & 63)) & (cell >> (hashes >> 6 & 63)) & 1
            )
            last_idx = last_idx[positions[last_idx] >= width - 1]
            for start in range(0, len(last_idx), _ROWS_PER_BATCH):
                batch_idx = last_idx[start : start + _ROWS_PER_BATCH]
                yield batch_idx, hashes[batch_idx]


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Find the benchmark items that overlap each document and measure the overlap.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns
    ``doc_id``, ``n_words``, ``spans`` (word ranges covered by matching windows, end exclusive),
    ``n_hit`` (number of words in those spans), ``items`` (matching item IDs as sorted strings) and
    ``contaminated`` (true if there are matches and they cover at least ``percent`` of the words).

    Null or empty texts have no words and are not contaminated. Documents with a null ID are
    dropped, and the rest are deduplicated by ID. Duplicate items count once; items with a null ID
    still match but are omitted from ``items``. Other columns are ignored. An empty benchmark flags
    no documents, and an empty corpus returns no rows. Long texts are never truncated.
    """
    docs = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    with scratch() as store:
        windows = store(
            benchmark.selectExpr("string(item_id) AS item_id", "text")
            .mapInArrow(
                partial(_extract_windows, window_words),
                "item_id string, words array<binary>, shingles array<long>",
            )
            .withColumn("window_id", F.expr("unhex(md5(to_json(words)))"))
        )
        distinct_windows = store(windows.drop("item_id").dropDuplicates(["window_id"]))
        prefixes = store(_select_rarest_shingles(distinct_windows, docs))
        probes = store(
            docs.mapInArrow(
                partial(_generate_probes, _build_bloom_filter(prefixes), window_words),
                "doc_id long, n_words long, shingle long, position long, near array<binary>",
            )
        )
        matches = store(_find_occurrences(probes, prefixes, window_words))
        doc_windows = store(matches.select("doc_id", "window_id").distinct())
        matched_items = (
            salted_join(
                doc_windows,
                windows.select("window_id", "item_id"),
                "window_id",
                "doc_id",
            )
            .groupBy("doc_id")
            .agg(*aliased_columns(items="sort_array(collect_set(item_id))"))
        )
        overlaps = store(_merge_spans(matches).join(matched_items, "doc_id"))
        return materialize(
            probes.filter("shingle IS NULL")
            .join(overlaps, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "coalesce(spans, array()) AS spans",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(items, array()) AS items",
                f"coalesce(100 * n_hit >= {percent} * n_words, false) AS contaminated",
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the uncontaminated documents, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = (
        measure_contamination(docs, benchmark).filter("contaminated").select("doc_id")
    )
    return docs.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")


def _select_rarest_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Select each window's rarest ``shingle``, with its ``width`` and last-word ``offset``."""
    shingles = windows.selectExpr(
        "window_id",
        "size(words) - size(shingles) + 1 AS width",
        "posexplode(shingles) AS (place, shingle)",
    )
    frequencies = (
        docs.mapInArrow(
            partial(_count_shingles, _build_bloom_filter(shingles)),
            "shingle long, count long",
        )
        .groupBy("shingle")
        .agg(*aliased_columns(frequency="sum(count)"))
    )
    rarest = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window_id", "width")
        .agg(
            *aliased_columns(
                prefix="min(struct(coalesce(frequency, 0), shingle, place))"
            )
        )
    )
    return windows.join(rarest, "window_id").selectExpr(
        "window_id",
        "words",
        "width",
        "prefix.shingle",
        "prefix.place + width - 1 AS offset",
    )


def _build_bloom_filter(shingles: DataFrame) -> _ShingleBloomFilter:
    count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
    cells = np.zeros(
        min(max(1 << count.bit_length(), 1 << 16), MAX_FILTER_CELLS), np.int64
    )
    bitmask = "shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63))"
    cell_idx = F.expr(f"shiftright(shingle, 12) & {len(cells) - 1}").alias("cell")
    masks = (
        shingles.groupBy(cell_idx)
        .agg(*aliased_columns(bits=f"bit_or({bitmask})"))
        .toArrow()
    )
    cells[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return _ShingleBloomFilter(sorted(widths), cells)


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the start and end word offsets of every window match in each document."""
    length_filter = "size(words) <= n_words"
    position_filter = (
        "position >= offset AND position - offset + size(words) <= n_words"
    )
    candidate = f"slice(near, int(least(position, {window_words - 1})) - offset + 1, size(words))"
    return (
        salted_join(probes, prefixes, "shingle", "doc_id")
        .filter(
            f"if({length_filter} AND {position_filter}, {candidate} = words, false)"
        )
        .selectExpr(
            "doc_id",
            "window_id",
            "position - offset AS start",
            "position - offset + size(words) AS end",
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent matches into spans."""
    window_spec = "PARTITION BY doc_id ORDER BY start, end"
    prev_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.selectExpr("doc_id", "start", "end", f"start > {prev_end} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS span")
        .groupBy("doc_id", "span")
        .agg(*aliased_columns(start="min(start)", end="max(end)"))
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                spans="sort_array(collect_list(struct(start, end)))",
                n_hit="sum(end - start)",
            )
        )
    )


def _extract_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the words and shingle hashes of every sliding window of each benchmark item."""
    width = min(SHINGLE_WORDS, length)
    for batch in slice_batches(batches, size=1 << 17):
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        item_idx = segment_ids(words.bounds)
        window_sizes = np.minimum(words.counts(), length)[item_idx]
        last_idx = np.flatnonzero(words.positions() >= window_sizes - 1)
        first_idx = last_idx - window_sizes[last_idx] + 1
        offsets, indices = _expand_ranges(
            np.minimum(first_idx + width - 1, last_idx), last_idx + 1
        )
        hashes = words.grams(width)[-1].view(np.int64)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_idx[last_idx]),
                "words": _extract_passages(words, first_idx, last_idx + 1),
                "shingles": pa.ListArray.from_arrays(offsets, hashes[indices]),
            }
        )


def _count_shingles(
    wanted: _ShingleBloomFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for _, hashes in wanted.passing(split_words(batch["text"], NOT_ALPHANUMERIC)):
            yield pa.record_batch(list(count_values(hashes)), ["shingle", "count"])


def _generate_probes(
    wanted: _ShingleBloomFilter, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a null-shingle row per document, plus a row per candidate prefix with its context."""
    columns = ["doc_id", "n_words", "shingle", "position", "near"]
    for batch in slice_batches(batches):
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        nulls = [
            pa.nulls(len(batch), t)
            for t in (pa.int64(), pa.int64(), pa.list_(pa.binary()))
        ]
        yield pa.record_batch([batch["doc_id"], words.counts(), *nulls], columns)
        for last_idx, hashes in wanted.passing(words):
            doc_idx = np.searchsorted(words.bounds, last_idx, "right") - 1
            start = words.bounds[doc_idx]
            end = words.bounds[doc_idx + 1]
            context = np.maximum(last_idx - reach + 1, start), np.minimum(
                last_idx + reach, end
            )
            arrays = [
                end - start,
                hashes,
                last_idx - start,
                _extract_passages(words, *context),
            ]
            yield pa.record_batch([batch["doc_id"].take(doc_idx), *arrays], columns)


def _extract_passages(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    offsets, indices = _expand_ranges(starts, ends)
    return pa.ListArray.from_arrays(offsets, words.spelled(indices))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into list offsets and a flat array of indices."""
    offsets = lengths_to_offsets(ends - starts)
    return offsets, np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], ends - starts
    )
