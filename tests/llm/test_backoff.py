"""Test Stupid Backoff scores against hand-computed values and a brute-force reference."""

from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from shopgrade.llm.backoff import backoff_scores
from shopgrade.llm.batches import pack, unpack
from shopgrade.llm.definitions import DOCUMENT_PERPLEXITY_SQL
from shopgrade.llm.ngram_counts import DIGEST, BundleJoin, Grams, RowJoin
from shopgrade.llm.queries import document_perplexity
from tests.comparison import assert_matches_sql
from tests.llm.corpus import collect_by_id, documents, generate_text, table, write


def test_scores_with_separate_training_corpus_match_hand_computed_values(spark):
    training_df = documents(spark, ["a b c a b d", "b c"])
    rows = [
        "A b c",
        "d b c",
        "c b",
        "a z",
        None,
        {"doc_id": 0, "text": "A b c"},
        {"doc_id": None},
    ]
    actual = collect_by_id(backoff_scores(documents(spark, rows), training_df))
    expected = {
        0: 2 / 8 * 2 / 2 * 1 / 2,
        1: 1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3),
        2: 2 / 8 * (0.4 * 3 / 8),
        3: 2 / 8 * (0.4 * 0.4 * 1 / 8),
        4: 1,
    }
    assert {i: row.log10_score for i, row in actual.items()} == approx(
        {i: log10(score) for i, score in expected.items()}
    )
    assert [actual[i].n_backoffs for i in range(5)] == [0, 2, 1, 2, 0]
    assert (actual[0].perplexity, actual[4].perplexity) == (approx(2), None)


@pytest.mark.parametrize("plan", [RowJoin, BundleJoin])
def test_join_strategies_match_reference_sql_on_edge_cases_with_small_blocks(
    spark, tmp_path, plan
):
    texts = [
        f"{generate_text(i % 7, 10)} the {generate_text(i, 30)} the end"
        for i in range(60)
    ]
    texts += [None, "", " ", "the", "the end " * 20_000, *["a copy of a text"] * 30]
    # The unseeded hashes of these two words collide in their first 52 bits.
    texts += ["rzelvvex", "tgp707y3"]
    scores_df = backoff_scores(
        documents(spark, texts), block_bytes=10_000, passes=2, plan=plan
    )
    input_dir = write(tmp_path, documents=table(texts))
    assert_matches_sql(scores_df.toArrow(), DOCUMENT_PERPLEXITY_SQL, input_dir)


def test_empty_input_returns_no_rows(spark):
    assert backoff_scores(documents(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    scores_df = document_perplexity(spark, input_dir)
    assert_matches_sql(scores_df.toArrow(), DOCUMENT_PERPLEXITY_SQL, input_dir)


def test_handles_higher_order_ngrams_and_empty_blocks(spark):
    training_df = documents(spark, ["a b c d", "a b c e", "x b c e"])
    texts = ["a b c d", None]
    actual = collect_by_id(
        backoff_scores(documents(spark, texts), training_df, order=4, block_bytes=1)
    )
    assert (actual[0].log10_score, actual[1].log10_score) == (
        approx(log10(2 / 12 * 1 / 2)),
        0,
    )


def test_partially_colliding_digests_are_counted_separately(spark):
    join = BundleJoin(2, 1)
    digests = np.array([(1, 2), (1, 4), (3, 2), (1, 2)], DIGEST)
    payload = join.sent(
        Grams(0, digests, np.int32([3, 5, 8, 9]), np.int32([1, 10, 100, 1000]))
    )
    result = join.joined(spark.createDataFrame(pa.table(payload)), least=1).toArrow()
    assert dict(zip(*join.received(result), strict=True)) == {
        3: 1001,
        5: 10,
        8: 100,
        9: 1001,
    }


@pytest.mark.parametrize("values", [[], [0], [2**63 - 1, 1, 256, 2**40]])
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values
