"""Feature extraction for the two document views used by the quality classifier.

The content view has hashed byte trigram frequencies and n-gram repetition rates.
The metadata view has no lexical features, only the page's source, language, size and layout.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from shopgrade.llm.batches import flatten, segment_ids, slice_batches, count_values
from shopgrade.llm.words import WHITE_SPACE, Words, split_words

_TRIGRAM_BITS = 8
_REPETITION_WIDTHS = 3
_CATEGORY_SLOTS = 64

# Byte classes whose frequencies are the layout features; the last is a catch-all for other ASCII.
_BYTE_CLASSES = (
    b"\n",
    WHITE_SPACE,
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    bytes(range(128, 256)),
    bytes(range(128)),
)
_BYTE_TO_CLASS = np.array(
    [[b in byte_class for byte_class in _BYTE_CLASSES].index(True) for b in range(256)],
    np.uint8,
)

# Dimension of each view's float16 feature vector.
VIEWS = {
    "content": 2**_TRIGRAM_BITS + _REPETITION_WIDTHS,
    "metadata": _CATEGORY_SLOTS + len(_BYTE_CLASSES) + 4,
}


def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the content and metadata feature vectors from batches of documents."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        data, offsets = flatten(batch["text"])
        views = {
            "content": _content_features(data, offsets, words),
            "metadata": _metadata_features(batch, words),
        }
        packed = {
            name: [row.tobytes() for row in features.astype(np.float16)]
            for name, features in views.items()
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "blank": words.counts() == 0} | packed
        )


def _content_features(
    data: np.ndarray, offsets: np.ndarray, words: Words
) -> np.ndarray:
    trigrams = data.astype(np.uint32)
    for _ in range(2):
        previous = np.append(np.uint32(0), trigrams)
        previous[offsets] = 0
        trigrams = previous[:-1] << 8 | data
    slots = trigrams * 0x9E3779B1 >> (32 - _TRIGRAM_BITS)
    distinct_counts = [
        [
            len(count_values(ngrams[start:end])[0])
            for start, end in pairwise(words.bounds.tolist())
        ]
        for ngrams in words.grams(_REPETITION_WIDTHS)
    ]
    repetition_rates = 1 - np.array(distinct_counts) / np.maximum(words.counts(), 1)
    return np.hstack(
        [
            _slot_frequencies(slots, offsets, 2**_TRIGRAM_BITS),
            _sqrt_scale(repetition_rates.T),
        ]
    )


def _metadata_features(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    categories = np.zeros((len(batch), _CATEGORY_SLOTS))
    for name in ("source", "lang"):
        hashes = [
            xxhash.xxh32_intdigest(f"{name}={v!r}".encode())
            for v in batch[name].to_pylist()
        ]
        categories[np.arange(len(batch)), np.array(hashes) % _CATEGORY_SLOTS] += 1
    data, offsets = flatten(batch["text"])
    pages = (
        words.data[start:end].split(b"\n") for start, end in pairwise(offsets.tolist())
    )
    line_counts, distinct_line_counts = np.array(
        [(len(page), len(set(page))) for page in pages]
    ).T
    return np.column_stack(
        [
            categories,
            _slot_frequencies(_BYTE_TO_CLASS[data], offsets, len(_BYTE_CLASSES)),
            np.log1p(batch["n_chars"].fill_null(0).to_numpy().clip(0)),
            np.log1p(words.counts() / line_counts),
            np.log1p(np.diff(offsets) / np.maximum(words.counts(), 1)),
            _sqrt_scale(1 - distinct_line_counts / line_counts),
        ]
    )


def _slot_frequencies(
    slots: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return the scaled fraction of each text's bytes that map to each slot."""
    counts = np.bincount(
        segment_ids(offsets) * n_slots + slots, minlength=(len(offsets) - 1) * n_slots
    )
    return _sqrt_scale(
        counts.reshape(-1, n_slots) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _sqrt_scale(proportions: np.ndarray) -> np.ndarray:
    """Apply a variance-stabilizing square root, scaled to bring the variance close to 1."""
    return 8 * np.sqrt(proportions)
