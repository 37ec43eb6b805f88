"""Executor-side n-gram scoring: explode document blocks into n-grams and sum the word scores.

A block is a few megabytes of documents read together by one task, with their words concatenated.
An n-gram is identified by the end index of its first occurrence in the block. Its *slot* is that
index plus (n - 1) times the block's word count.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from shopgrade.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    pack,
    mix64,
    slice_batches,
    unpack,
)
from shopgrade.llm.ngram_counts import DIGEST, CountJoin, Grams
from shopgrade.llm.words import hash_words, split_words

BLOCK_SCHEMA = """documents array<struct<doc_id: long, counted: boolean, scored: boolean, n_words: long>>,
    spellings binary, word_lengths binary, words binary, repeats array<binary>"""


def split(
    order: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its ``documents``, vocabulary and dictionary-encoded ``words``.

    For each n >= 2, ``repeats`` holds the distance from each n-gram back to its first occurrence.
    """
    for batch in slice_batches(batches, size=size):
        words = split_words(batch["text"])
        indices = np.arange(len(words.starts))
        positions = words.positions()
        encoded = words.spelled(indices).dictionary_encode()
        ngram_ids = word_ids = encoded.indices.to_numpy().astype(np.int64)
        repeats = []
        for lag in range(1, order):
            ngram_ids = _first_occurrence_indices(
                np.where(
                    positions >= lag, np.roll(ngram_ids, 1) << 32 | word_ids, ~indices
                )
            )
            repeats.append(pack(indices - ngram_ids))
        documents = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts())
        )
        vocabulary = split_words(encoded.dictionary)
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays(
                    [0, len(batch)], documents.to_struct_array()
                ),
                "spellings": [vocabulary.data],
                "word_lengths": [pack(vocabulary.ends - vocabulary.starts)],
                "words": [pack(word_ids)],
                "repeats": pa.array([repeats], pa.list_(pa.binary())),
            }
        )


def explode(
    join: CountJoin, hash_range: int, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams of every order that fall in the given hash range."""
    for block in (
        _Block(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    ):
        high, low = block.vocabulary_hashes()
        # Filter on a 16-bit rolling hash so that only n-grams in this range need a full digest.
        rolling_hashes = short_hashes = (high >> 48).astype(np.uint16)[block.words]
        parts = []
        for n, first_indices in enumerate(block.firsts(), start=1):
            in_range = rolling_hashes * np.uint32(ranges) >> 16 == hash_range
            end_indices = np.flatnonzero(
                in_range & (first_indices == block.places) & (block.position >= n - 1)
            )
            rolling_hashes = np.roll(rolling_hashes, 1) * 3 + short_hashes
            word_ids = [block.words[end_indices - lag] for lag in range(n)]
            digests = np.empty(len(end_indices), DIGEST)
            digests["high"], digests["low"] = _gram_hashes(
                high, word_ids
            ), _gram_hashes(low, word_ids)
            counts = np.bincount(
                first_indices[block.counted], minlength=len(first_indices)
            )[end_indices]
            slots = end_indices + (n - 1) * len(first_indices)
            parts.append((digests, slots.astype(np.int32), counts.astype(np.int32)))
        yield join.sent(
            Grams(block.number, *map(np.concatenate, zip(*parts, strict=True)))
        )


def score(
    join: CountJoin,
    order: int,
    penalty: float,
    all_words: int,
    stored: pa.Table,
    found: pa.Table,
) -> pa.Table:
    """Sum the log scores of each scored document, using the ``total`` of each matched n-gram."""
    block = _Block(stored)
    totals = np.zeros((order, len(block.places)), np.int64)
    totals.put(*join.received(found))
    context_counts = all_words - block.lengths[block.document] * block.counted
    matched_order = np.zeros(len(context_counts), int)
    ratio = 1 / np.maximum(context_counts, 1)
    for n, first_indices in enumerate(block.firsts(), start=1):
        counts = totals[n - 1, first_indices]
        counted_indices = np.flatnonzero((counts > 0) & block.counted)
        doc_ngram_ids = _factorize(
            block.document[counted_indices] << 32 | first_indices[counted_indices]
        )
        counts[counted_indices] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        matched = np.flatnonzero(counts)
        matched_order[matched], ratio[matched] = (
            n,
            counts[matched] / context_counts[matched],
        )
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.document, values, len(block.lengths)).astype(
            values.dtype
        )

    backoffs = np.minimum(block.position + 1, order) - matched_order
    scores = {
        "doc_id": block.documents["doc_id"],
        "n_words": block.lengths,
        "n_backoffs": sum_by_document(backoffs),
        "log10_score": sum_by_document(np.log10(ratio) + backoffs * np.log10(penalty)),
    }
    return pa.table(scores).filter(block.documents["scored"])


class _Block:
    """A deserialized block, with each word's ``document`` index and ``position`` within it."""

    def __init__(self, stored: pa.Table | pa.RecordBatch):
        self._row = {name: stored[name][0] for name in stored.column_names}
        self.words = unpack(self._row["words"].as_py())
        self.number, self.places = self._row["block"].as_py(), np.arange(
            len(self.words)
        )
        self.documents = pa.Table.from_struct_array(self._row["documents"].values)
        self.lengths = self.documents["n_words"].to_numpy()
        self.document = segment_ids(lengths_to_offsets(self.lengths))
        self.position = self.places - lengths_to_offsets(self.lengths)[self.document]
        self.counted = np.repeat(self.documents["counted"].to_numpy(), self.lengths)

    def firsts(self) -> Iterator[np.ndarray]:
        """For each n >= 1, yield the first-occurrence index of the n-gram ending at each word."""
        yield _first_indices_from_codes(self.words)
        for distances in self._row["repeats"].as_py():
            yield self.places - unpack(distances)

    def vocabulary_hashes(self) -> list[np.ndarray]:
        """Return the high and low halves of each distinct word's digest."""
        offsets = lengths_to_offsets(unpack(self._row["word_lengths"].as_py()))
        vocabulary_bytes = self._row["spellings"].as_py()
        return [
            hash_words(vocabulary_bytes, offsets[:-1], offsets[1:], seed)
            for seed in (1, 2)
        ]


def _gram_hashes(word_hashes: np.ndarray, word_ids: list[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, word_hash: mix64(acc * 3 + word_hash),
        map(word_hashes.take, word_ids),
    )


def _factorize(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return _first_indices_from_codes(_factorize(values))


def _first_indices_from_codes(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must be in ``[0, len(codes))``."""
    first_indices = np.full(len(codes), len(codes))
    np.minimum.at(first_indices, codes, np.arange(len(codes)))
    return first_indices[codes]
