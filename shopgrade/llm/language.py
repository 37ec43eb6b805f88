"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it
was observed, plus an escape cost for each longer context: method C, with exclusion (Moffat,
"Implementing the PPM Data Compression Scheme", 1990). Counts are fixed after training, so a text's
code length is a sum over its n-grams. The language with the shortest code length is predicted.

Before encoding, A-Z are lowercased and each run of non-letter ASCII is collapsed to one space.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrade.llm.batches import flatten, run_bounds, slice_batches, count_values
from shopgrade.llm.frames import sample_texts

UNDETERMINED = "und"
ORDER = 3
MAX_TRAINING_BYTES = 16 << 20

# Typical bits per byte: about 2 for prose, up to 15 for unusual words in a known script, and over
# 20 for unseen bytes.
MAX_BITS_PER_BYTE = 16.0

_WINDOW = 1 << 19
_LETTER = r"\pL"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
).lower()


class Level(NamedTuple):
    """One level of a context tree. N-grams are packed into integers, with the last byte lowest."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: total count, number of distinct bytes, and their total count in the parent level.
    summary: np.ndarray


class LanguageModel(NamedTuple):
    """Per-language context trees, covering context lengths from 0 to ``order`` bytes."""

    order: int
    trees: dict[str, list[Level]]


def fit_languages(
    examples: DataFrame,
    order: int = ORDER,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Fit a context tree per ``lang`` from ``text``, skipping rows where either is missing.

    The model is trained on a sample of whole texts, with ``max_training_bytes`` split equally among
    the languages. This bounds the model size, since each byte adds at most one node per level.
    Duplicate texts count once. Other columns are ignored, and empty input gives an empty model.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    labelled = examples.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS label", "text"
    )
    counts = (
        sample_texts(labelled, max_training_bytes)
        .mapInArrow(partial(_count_grams, order), "label string, gram long, count long")
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["label"], lang))
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of ``lang_pred``, its posterior ``score`` and the code length in ``bits``.

    Texts that are null or contain no letters get ``und`` with score 0 and null bits, as do all
    texts if the model is empty. Ties resolve to the first language in code point order. Each row
    is scored independently on its text, including duplicates, and empty input returns no rows.
    Long texts are encoded one window at a time, without truncation.
    """

    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], size=_WINDOW)
        return pa.concat_arrays([_predict(model, batch["text"]) for batch in batches])

    return F.arrow_udf(predict, "lang_pred string, score double, bits double")(text)


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep rows whose ``text`` matches one of the model's languages with at least ``min_score``.

    The score is relative to the other languages, so even text in an unseen script gets a
    prediction. Such text is dropped because its code length exceeds ``max_bits_per_byte``.
    An empty model cannot score texts, so it only drops those that contain no letters.
    """
    if not model.trees:
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction = identify_language(model)
    within_bit_limit = prediction["bits"] <= F.octet_length("text") * float(
        max_bits_per_byte
    )
    return docs.filter(within_bit_limit & (prediction["score"] >= min_score))


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return code lengths in bits, with one row per text and one column per language."""
    bits = np.zeros((len(texts), len(model.trees)))
    for grams, rows, starts in _gram_windows(texts, model.order):
        encoded = pa.array(grams).dictionary_encode()
        unique = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        for column, tree in enumerate(model.trees.values()):
            bits[rows, column] += np.add.reduceat(
                _gram_bits(tree, unique).take(inverse), starts
            )
    return bits


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
    bits = code_lengths(model, texts) if model.trees else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    labels = pa.array([UNDETERMINED, *model.trees]).take(
        is_scorable * (1 + bits.argmin(axis=1))
    )
    fields = [
        labels,
        pa.array(is_scorable * posterior),
        pa.array(min_bits, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits"])


def _gram_windows(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each window's per-byte n-grams, with the row indices and start offsets of its texts.

    The context at the start of each text is zero-padded.
    """
    raw, offsets = flatten(texts)
    data = np.frombuffer(raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[offsets] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    padded = bytes(7) + data[~is_extra_space[:-1]].tobytes() + bytes(1)
    eight_grams = np.ndarray(offsets[-1], ">i8", padded, strides=(1,))
    for start in range(0, offsets[-1], _WINDOW):
        grams = _suffix(
            eight_grams[start : start + _WINDOW].astype(np.int64), order + 1
        )
        for depth in range(order):
            leading_idx = offsets - start + depth
            leading_idx = leading_idx[(leading_idx >= 0) & (leading_idx < len(grams))]
            grams[leading_idx] = _suffix(grams[leading_idx], depth + 1)
        window_offsets = np.clip(offsets - start, 0, len(grams))
        rows = np.flatnonzero(np.diff(window_offsets))
        yield grams, rows, window_offsets[rows]


def _suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << 8 * length) - 1)


def _count_grams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for window, _, _ in _gram_windows(texts, order):
                grams, counts = count_values(window)
                labels = pa.repeat(label, len(grams))
                yield pa.record_batch({"label": labels, "gram": grams, "count": counts})


def _build_context_tree(
    longest_grams: np.ndarray, frequencies: np.ndarray, order: int
) -> list[Level]:
    """Build all levels of a context tree from the highest-order n-gram counts."""
    tree = []
    for depth in range(order + 1):
        grams, inverse = np.unique(
            _suffix(longest_grams, depth + 1), return_inverse=True
        )
        counts = np.bincount(inverse, frequencies)
        parent_counts = (
            _lookup_values(tree[-1].grams, tree[-1].counts, _suffix(grams, depth))
            if tree
            else counts
        )
        starts = run_bounds(grams >> 8)[:-1]
        summary = np.add.reduceat(
            np.stack([counts, np.ones_like(counts), parent_counts]), starts, axis=1
        )
        tree.append(Level(grams, counts, grams[starts] >> 8, summary))
    return tree


def _gram_bits(tree: list[Level], grams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte, given the preceding bytes."""
    probs = np.ones(len(grams))
    pending = np.arange(len(grams))
    excluded_count = excluded_bytes = np.zeros(len(grams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = _suffix(grams[pending], depth + 1)
        count = _lookup_values(level.grams, level.counts, suffixes)
        total, distinct, parent_total = _lookup_values(
            level.contexts, level.summary, suffixes >> 8
        )
        escape_count = distinct - excluded_bytes
        # An escape costs zero bits if the context has no bytes left after exclusion.
        numerator = np.maximum(np.where(count > 0, count, escape_count), 1)
        probs[pending] *= numerator / np.maximum(
            total - excluded_count + escape_count, 1
        )
        unseen = count == 0
        pending = pending[unseen]
        excluded_count = parent_total[unseen]
        excluded_bytes = distinct[unseen]
    probs[pending] /= 256 - excluded_bytes
    return -np.log2(probs)


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values for ``query_keys`` in sorted ``keys``, returning 0 for missing keys."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == query_keys)
