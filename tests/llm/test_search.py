"""Top-k search matches brute-force search."""

import random

import pyarrow as pa

from shopgrade.llm.definitions import NEAREST_EMBEDDINGS_SQL
from shopgrade.llm.queries import nearest_embeddings
from shopgrade.llm.search import top_k
from tests.comparison import assert_matches_sql
from tests.llm.corpus import with_conflicting_columns, write


def make_sparse_vectors_df(spark, vectors):
    rows = [(i, terms and list(terms.items())) for i, terms in vectors]
    schema = "id long, terms array<struct<term: int, weight: long>>"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(1))


def test_sparse_top_k_matches_brute_force_across_blocks_with_ties(spark):
    rng = random.Random(1)
    corpus = {
        i: {t: rng.randint(-3, 300) for t in rng.sample(range(90), 4)}
        for i in range(150)
    }
    queries = [(i, corpus[i]) for i in range(0, 150, 5)]
    expected = []
    for query_id, terms in queries:
        scores = {
            i: sum(w * vector.get(t, 0) for t, w in terms.items())
            for i, vector in corpus.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:30]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    input_dfs = make_sparse_vectors_df(spark, queries), make_sparse_vectors_df(
        spark, corpus.items()
    )
    assert (
        sorted(top_k(*input_dfs, 30, query_block=16, corpus_block=40).collect())
        == expected
    )


def test_handles_null_and_duplicate_ids_null_terms_and_score_overflow(spark):
    corpus = [(1, {0: 2**62}), (2, {0: 1}), (2, {0: 1}), (None, {0: 9}), (3, None)]
    result_df = top_k(
        make_sparse_vectors_df(spark, [(2, {0: 8})]),
        make_sparse_vectors_df(spark, corpus),
        5,
        skip_own_id=False,
    )
    assert sorted(result_df.collect()) == [
        (2, 1, 1, 2**63 - 1),
        (2, 2, 2, 8),
        (2, 3, 3, 0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        top_k(
            make_sparse_vectors_df(spark, [(1, {0: 1})]),
            make_sparse_vectors_df(spark, []),
            3,
        ).collect()
        == []
    )


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    vectors = {0: [0.5, -0.01], 1: [1, 1, 1], 2: [], 3: [1.0] * 5000, 4: [-1000]}
    vectors |= {20: None, 5: [1, None], 6: [float("nan"), 1], 40: [1, float("-inf")]}
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    columns = {"vec_id": list(vectors), "embedding": embeddings}
    actual = nearest_embeddings(
        spark, write(tmp_path, embeddings=pa.table(columns))
    ).collect()
    assert sorted(actual) == [
        (0, 1, 1, 1984),
        (0, 2, 3, 1984),
        (0, 3, 2, 0),
        (0, 4, 4, -2_048_000),
    ]


def test_sample_data_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    assert_matches_sql(
        nearest_embeddings(spark, input_dir).toArrow(),
        NEAREST_EMBEDDINGS_SQL,
        input_dir,
    )
