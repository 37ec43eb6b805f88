"""Executor-side near-duplicate detection: MinHash sketching, pair filtering and verification."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shopgrade.llm.batches import (
    flatten,
    lengths_to_offsets,
    segment_ids,
    run_bounds,
    slice_batches,
    count_values,
    rebatch_by_key,
)
from shopgrade.llm.words import split_words


class MinHash(NamedTuple):
    """MinHash LSH settings that control the similarity threshold and recall.

    A pair at the threshold shares no band with probability ``(1 - threshold ** rows) ** bands``,
    five in a million by default. A pair that shares a band is pruned once its posterior probability
    of reaching the threshold falls below its batch's share of ``miss_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    batch: int = 40
    miss_probability: float = 1e-6
    seed: int = 0

    def least_matches(self) -> list[tuple[int, int]]:
        """Return, per batch, the hashes compared so far and the minimum matches to keep a pair.

        The prior is biased towards similarity by one mismatch, so the posterior also bounds false
        negatives for pairs exactly at the threshold. Signatures keep one byte per hash, so two
        different minima collide with probability 1/256.
        """
        num_hashes = self.bands * self.rows
        batch_ends = [*range(self.batch, num_hashes, self.batch), num_hashes]
        similarity = (np.arange(4000) + 0.5) / 4000
        match_prob = similarity + (1 - similarity) / 256
        meets_threshold = similarity + 0.5 / 4000 >= self.threshold
        cutoffs = []
        for num_compared in batch_ends:
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches - 1
            ) * np.log1p(-match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            cutoffs.append(
                (
                    num_compared,
                    int((posterior < self.miss_probability / len(batch_ends)).sum()),
                )
            )
        return cutoffs


def sketch(
    settings: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit fingerprint and signature of each document's shingle set."""
    num_hashes = settings.bands * settings.rows
    multipliers = (
        np.random.default_rng(settings.seed).integers(0, 2**32, num_hashes, np.uint32)
        | 1
    )
    for batch in slice_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], settings.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        minima = np.zeros((num_hashes, len(shingle_sets)), np.uint32)
        minima[:, sizes > 0] = [
            np.minimum.reduceat(hashes * m, starts) for m in multipliers
        ]
        signatures = (minima.T * multipliers >> 24).astype(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def full_sets(
    settings: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the sorted 64-bit hashes of all shingles in each document."""
    for batch in slice_batches(batches):
        shingle_sets = _shingle_sets(batch["text"], settings.shingle_words)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "shingles": [s.tobytes() for s in shingle_sets]}
        )


def exploded_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``full_sets`` output into one row per ``shingle``, with the ``size`` of its set."""
    for batch in slice_batches(batches, "shingles"):
        data, offsets = flatten(batch["shingles"])
        row_indices = segment_ids(offsets // 8)
        shingles = data.copy().view(np.int64)
        doc_ids = batch["doc_id"].take(row_indices)
        sizes = np.diff(offsets // 8)[row_indices]
        yield pa.record_batch({"doc_id": doc_ids, "size": sizes, "shingle": shingles})


def screen(
    rows_per_band: int,
    least_matches: list[tuple[int, int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter each tile's probe-target pairs by comparing signatures one batch of hashes at a time.

    Skips pairs in the same component (``party``) and pairs that share a band earlier than the
    tile's. Yields the documents of the remaining candidate pairs. Each probe lists its candidates
    in ``partners``, by descending estimated similarity.
    """
    for batch in rebatch_by_key(batches, "tile"):
        doc_ids, component_ids, band_ids = (
            batch[name].to_numpy() for name in ("doc_id", "party", "band")
        )
        is_probe, is_target = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("probe", "target")
        )
        signatures = flatten(batch["signature"])[0].reshape(len(batch), -1)
        bands = np.unique(signatures.view(f"S{rows_per_band}"), return_inverse=True)[1]
        bands = bands.astype(np.int32)
        is_paired = np.zeros(len(batch), bool)
        candidate_counts = np.zeros(len(batch), int)
        candidate_ids = []
        for start, end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            probes, targets = (
                start + np.flatnonzero(mask[start:end])
                for mask in (is_probe, is_target)
            )
            a = np.repeat(probes, len(targets))
            b = np.tile(targets, len(probes))
            is_eligible = (component_ids[a] != component_ids[b]) & (
                (a < b) | ~is_target[a]
            )
            a, b = a[is_eligible], b[is_eligible]
            earlier_bands = bands[:, : band_ids[start]]
            is_first_collision = ~(earlier_bands[a] == earlier_bands[b]).any(axis=1)
            a, b = _sequential_test(
                signatures, a[is_first_collision], b[is_first_collision], least_matches
            )
            is_paired[a] = is_paired[b] = True
            candidate_counts[start:end] = np.bincount(a - start, minlength=end - start)
            candidate_ids.append(doc_ids[b])
        candidate_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(candidate_counts), np.concatenate(candidate_ids)
        )
        with_candidates = batch.select(["tile", "doc_id", "party"]).append_column(
            "partners", candidate_lists
        )
        yield with_candidates.filter(is_paired)


def confirm(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidates by exact Jaccard similarity, unless already connected."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for batch in rebatch_by_key(batches, "tile"):
        doc_ids, component_ids = batch["doc_id"].to_pylist(), batch["party"].to_pylist()
        shingle_sets = _unpack_sets(batch["shingles"])
        row_by_doc_id = {doc_id: row for row, doc_id in enumerate(doc_ids)}
        edges = []
        for start, end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            parents: dict[int, int] = {}
            for a, candidate_ids in enumerate(
                batch["partners"][start:end].to_pylist(), start
            ):
                for b in map(row_by_doc_id.get, candidate_ids):
                    root_a = _find_root(parents, component_ids[a])
                    root_b = _find_root(parents, component_ids[b])
                    if root_a == root_b:
                        continue
                    intersection, union = _intersection_union_sizes(
                        shingle_sets[a], shingle_sets[b]
                    )
                    if denominator * intersection >= numerator * union:
                        parents[root_b] = root_a
                        edges.append(
                            (component_ids[b], component_ids[a], intersection, union)
                        )
        node, neighbour, intersection, union = (
            np.array(edges, np.int64).reshape(-1, 4).T
        )
        distance = 1 - intersection / union
        yield pa.record_batch(
            {"node": node, "neighbour": neighbour, "distance": distance}
        )


def distances(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Compute the row-wise Jaccard distance between two columns of non-empty ``full_sets``."""
    overlaps = map(_intersection_union_sizes, _unpack_sets(ours), _unpack_sets(theirs))
    return pa.array(
        [1 - intersection / union for intersection, union in overlaps], pa.float64()
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. A text shorter than a shingle counts as one."""
    words = split_words(texts)
    ngrams = words.grams(shingle_words)[-1]
    return [
        count_values(ngrams[max(start, min(start + shingle_words, end) - 1) : end])[0]
        for start, end in pairwise(words.bounds.tolist())
    ]


def _sequential_test(
    signatures: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    least_matches: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass every batch's cutoff, sorted by ``a``, then descending matches."""
    matches, start = np.zeros(len(a), int), 0
    for end, min_matches in least_matches:
        if not len(a):
            break
        batch = signatures[:, start:end]
        matches += (batch[a] == batch[b]).sum(axis=1)
        passed = matches >= min_matches
        a = a[passed]
        b = b[passed]
        matches = matches[passed]
        start = end
    order = np.lexsort((-matches, a))
    return a[order], b[order]


def _unpack_sets(packed_sets: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten(packed_sets)
    return np.split(data.copy().view(np.uint64), offsets[1:-1] // 8)


def _intersection_union_sizes(ours: np.ndarray, theirs: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two sorted sets."""
    intersection = int(
        np.count_nonzero(ours.take(ours.searchsorted(theirs), mode="clip") == theirs)
    )
    return intersection, len(ours) + len(theirs) - intersection


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node
