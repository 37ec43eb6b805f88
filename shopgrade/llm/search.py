"""Exact top-k inner product search with term-at-a-time scoring.

The queries and the corpus are split into blocks, and each pair of blocks forms one cogroup of
bounded size, so neither side is broadcast. Each cogroup builds an inverted index, accumulates the
weighted postings of each term into dense score arrays, and selects its top k with ``np.partition``.
The candidates from all blocks are then merged per query.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.llm.batches import run_bounds
from shopgrade.llm.frames import deduplicate_by_id, count_chunks

QUERY_BLOCK = 16_384
CORPUS_BLOCK = 16_384

# Number of scores accumulated per batch; small enough to fit in the CPU cache.
_ACCUMULATORS = 1 << 18
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors to sparse rows (``id``, ``terms``) with weights ``floor(scale * x)``.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    dense = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = dense.filter(
        "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    terms = (
        f"transform(vector, (x, i) -> struct(i AS term, floor({scale} * x) AS weight))"
    )
    return finite.selectExpr("id", f"filter({terms}, t -> t.weight != 0) AS terms")


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    query_block: int = QUERY_BLOCK,
    corpus_block: int = CORPUS_BLOCK,
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs need a long ``id`` and ``terms``, an array of structs with a distinct integer
    ``term`` and an integer ``weight``. Other columns are ignored. Ties are broken by ascending id.
    Null or empty terms score 0 against every row. Rows with a null id are dropped, and the rest are
    deduplicated by id. The result is empty if either input is. Scores that would overflow a long
    are clamped to its range.
    """
    queries, corpus = (
        deduplicate_by_id(df.select("id", "terms"), "id") for df in (queries, corpus)
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = count_chunks(queries.count(), query_block)
    num_corpus_blocks = max(
        count_chunks(corpus.count(), corpus_block),
        count_chunks(parallelism, num_query_blocks),
    )

    def hash_to_block(num_blocks: int) -> str:
        return f"int(pmod(xxhash64(id), {num_blocks}))"

    def explode_blocks(num_blocks: int) -> str:
        return f"explode(sequence(0, {num_blocks - 1}))"

    blocked_queries = queries.selectExpr(
        "*",
        f"{hash_to_block(num_query_blocks)} AS across",
        f"{explode_blocks(num_corpus_blocks)} AS down",
    )
    blocked_corpus = corpus.selectExpr(
        "*",
        f"{explode_blocks(num_query_blocks)} AS across",
        f"{hash_to_block(num_corpus_blocks)} AS down",
    )
    candidates = (
        blocked_queries.groupBy("across", "down")
        .cogroup(blocked_corpus.groupBy("across", "down"))
        .applyInArrow(
            partial(_search, k, skip_own_id), "query_id long, id long, score long"
        )
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank"
    return candidates.selectExpr("query_id", rank, "id", "score").filter(f"rank <= {k}")


def _search(k: int, skip_own_id: bool, queries: pa.Table, corpus: pa.Table) -> pa.Table:
    """Return the top-scoring rows of one corpus block for each query in one query block."""
    if not len(queries) or not len(corpus):
        return _HITS_SCHEMA.empty_table()
    corpus = corpus.sort_by("id")
    corpus_ids = corpus["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    dtype = _narrowest_safe_dtype(queries["terms"], corpus["terms"])
    index = _build_inverted_index(corpus["terms"], dtype)
    batch_size = count_chunks(_ACCUMULATORS, len(corpus_ids))
    hit_tables = []
    for start in range(0, len(queries), batch_size):
        query_terms = queries["terms"].slice(start, batch_size)
        scores = np.zeros((len(query_terms), len(corpus_ids)), dtype)
        for term, (rows, query_weights) in _build_inverted_index(
            query_terms, dtype
        ).items():
            if term in index:
                columns, corpus_weights = index[term]
                _accumulate(
                    scores, rows, columns, query_weights[:, None] * corpus_weights
                )
        if dtype is object:
            scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        rows, columns = _top_k_indices(scores, k + skip_own_id)
        hits = [
            query_ids[start + rows],
            corpus_ids[columns],
            scores[rows, columns].astype(np.int64),
        ]
        hit_tables.append(pa.table(hits, schema=_HITS_SCHEMA))
    hits = pa.concat_tables(hit_tables).combine_chunks()
    return (
        hits.filter(pc.not_equal(hits["query_id"], hits["id"])) if skip_own_id else hits
    )


def _flatten_terms(terms: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's row index, term and weight. A null term or weight gives weight 0."""
    terms = terms.combine_chunks()
    term_ids, weights = (
        pc.struct_field(terms.flatten(), name) for name in ("term", "weight")
    )
    weights = pc.if_else(term_ids.is_valid(), weights, None)
    rows = np.repeat(
        np.arange(len(terms)), terms.value_lengths().fill_null(0).to_numpy()
    )
    return rows, term_ids.fill_null(0).to_numpy(), weights.fill_null(0).to_numpy()


def _narrowest_safe_dtype(*term_columns: pa.ChunkedArray) -> type:
    """Return the narrowest integer dtype that fits every partial sum (Cauchy-Schwarz bound)."""
    bound = 1.001
    for rows, _, weights in map(_flatten_terms, term_columns):
        bound *= np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=1))
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if bound < np.iinfo(dtype).max
        ),
        object,
    )


def _build_inverted_index(terms: pa.ChunkedArray, dtype: type) -> Postings:
    """Map each term to its rows and weights. Frequent terms get dense, zero-padded postings."""
    rows, term_ids, weights = _flatten_terms(terms)
    order = np.argsort(term_ids, kind="stable")
    all_rows = np.arange(len(terms))
    postings = {}
    rows = rows[order]
    term_ids = term_ids[order]
    weights = weights[order].astype(dtype)
    for start, end in pairwise(run_bounds(term_ids).tolist()):
        posting_list = rows[start:end], weights[start:end]
        if 4 * (end - start) >= len(terms):
            dense_weights = np.zeros(len(terms), dtype)
            dense_weights[posting_list[0]] = posting_list[1]
            posting_list = all_rows, dense_weights
        postings[int(term_ids[start])] = posting_list
    return postings


def _accumulate(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray, term_scores: np.ndarray
):
    if term_scores.shape == scores.shape:
        scores += term_scores
    elif len(columns) == scores.shape[1]:
        scores[rows] += term_scores
    else:
        scores[np.ix_(rows, columns)] += term_scores


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top k scores, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    is_tied = scores[rows, columns] == thresholds[rows]
    order = np.argsort(2 * rows + is_tied, kind="stable")
    selected = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[selected], columns[selected]
