"""Vectorized tokenization of texts into 64-bit word and word n-gram hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from shopgrade.llm.batches import flatten, mix64

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Words up to this many bytes are hashed in vectorized 8-byte chunks; longer ones individually.
_MAX_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """A batch of tokenized texts. Text i spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_words(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], self.counts())

    def grams(self, max_n: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each word, for n = 1 to ``max_n``.

        Near the start of a text, n-grams are truncated to the available words.
        """
        positions = self.positions()
        ngrams = [self.hashes]
        for lag in range(1, max_n):
            extended = mix64(ngrams[-1] * 3 + np.roll(self.hashes, lag))
            ngrams.append(np.where(positions >= lag, extended, ngrams[-1]))
        return ngrams

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(self.data)],
        )
        return words_and_gaps.take(2 * indices).cast(pa.binary())


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase ASCII letters and split on the given ASCII separators. Nulls yield no words."""
    raw, offsets = flatten(texts)
    data = raw.tobytes().lower()
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte range in ``data``. Different seeds give unrelated hashes."""
    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(lengths.view(np.uint64) + (seed << 32))
    pending = np.arange(len(starts))
    for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : ends[index]], seed
        )
    return hashes
