"""Near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopgrade.llm import frames, minhash, near_duplicates
from shopgrade.llm.definitions import DUPLICATE_DOCUMENTS_SQL
from shopgrade.llm.minhash import MinHash
from shopgrade.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shopgrade.llm.prefix_filter import prefix_buckets
from shopgrade.llm.queries import duplicate_documents
from shopgrade.sources.workspace import materialize
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    table,
    write,
)


def test_borderline_clusters_match_sql_with_small_tiles_and_no_broadcast(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(3)
    base_text = generate_text(1, 100)
    words = generate_text(2, 400).split()
    texts = [
        replace_words(base_text, *rng.sample(range(100), rng.randint(1, 4)), mark=i)
        for i in range(150)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(10 + i, rng.randint(4, 30))}"
        for i in range(60)
    ]
    texts += [generate_text(4, 30)] * 40 + [
        None,
        None,
        "",
        " ",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=4), block_documents=16
    )
    input_dir = write(tmp_path, documents=table(texts))
    assert_matches_sql(clusters_df.toArrow(), DUPLICATE_DOCUMENTS_SQL, input_dir)


@pytest.fixture
def seats(monkeypatch):
    """Record the row count of each tiles DataFrame passed to `_links`."""
    row_counts = []
    original_links = near_duplicates._links

    def links_spy(settings, signatures, sets, tiles):
        row_counts.append(tiles.count())
        return original_links(settings, signatures, sets, tiles)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return row_counts


def test_documents_with_shared_passage_cluster_correctly_at_linear_cost(spark, seats):
    texts = [
        f"{generate_text(1, 160)} {generate_text(10 + i, 21 + i % 30)}"
        for i in range(1_000)
    ]
    texts += [replace_words(text, 5, 170) for text in texts[::10]]
    actual = cluster_near_duplicates(
        documents(spark, texts), block_documents=16
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [
        *range(1_000),
        *range(0, 1_000, 10),
    ]
    assert sum(seats) < 2 * len(texts)


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(4)
    bases = [rng.sample(range(40), rng.randint(3, 20)) for _ in range(12)]
    sets = [
        set(rng.choice(bases)) ^ {*rng.sample(range(60), i % 3)} for i in range(150)
    ]
    rows = [
        (i, np.array(sorted(shingles), np.uint64).tobytes())
        for i, shingles in enumerate(sets)
    ]
    shingles_df = spark.createDataFrame(rows, "doc_id long, shingles binary").coalesce(
        2
    )
    buckets = defaultdict(set)
    for row in prefix_buckets(shingles_df, 0.8, materialize).collect():
        buckets[row.doc_id].add(row.bucket)
    pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    candidate_pairs = {(a, b) for a, b in pairs if buckets[a] & buckets[b]}
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(pairs) / 4
    )


def test_two_large_clusters_sharing_buckets_have_linear_cost(spark, seats):
    texts = [
        f"{generate_text(1, 250)} {generate_text(2 + i % 2, 50)} stamp{i}"
        for i in range(1_000)
    ]
    actual = cluster_near_duplicates(
        documents(spark, texts), block_documents=16
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        i: i % 2 for i in range(1_000)
    }
    assert sum(seats) < 3 * len(texts)


def test_single_bridge_edge_merges_two_large_clusters(spark):
    words = generate_text(1, 130).split()
    left, left_bridge, right_bridge, right = (
        " ".join(words[start : start + 100]) for start in (0, 6, 16, 22)
    )
    texts = [f"{text} stamp{i}" for text in (left, right) for i in range(60)]
    docs_df = documents(spark, [*texts, left_bridge, right_bridge])
    clusters_df = cluster_near_duplicates(
        docs_df, MinHash(bands=120, rows=2), block_documents=16
    )
    assert {row.component_id for row in clusters_df.collect()} == {0}


def test_deduplication_uses_inclusive_threshold_and_handles_edge_cases(spark):
    at_threshold = generate_text(1, 104).split()
    below_threshold = generate_text(2, 104).split()
    long_text = generate_text(3, 150_000)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    texts += [
        long_text,
        replace_words(long_text, 0, 70_000),
        long_text[: len(long_text) // 2] + generate_text(4, 75_000),
        None,
        None,
    ]
    id_edge_cases = [{"doc_id": None, "text": "x"}, {"doc_id": 2, "text": texts[2]}]
    docs_df = documents(spark, texts + id_edge_cases)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df.select("doc_id")).keys() == {
        0,
        2,
        3,
        4,
        6,
        7,
        8,
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    clusters_df = duplicate_documents(spark, input_dir)
    assert_matches_sql(clusters_df.toArrow(), DUPLICATE_DOCUMENTS_SQL, input_dir)


def test_pruning_false_negative_rate_is_within_miss_probability():
    match_probability = 0.8 + 0.2 / 256
    for max_miss_rate in (1e-2, 1e-6):
        min_matches = dict(MinHash(miss_probability=max_miss_rate).least_matches())
        survival_probs = np.ones(1)
        for num_compared in range(1, max(min_matches) + 1):
            survival_probs = np.convolve(
                survival_probs, [1 - match_probability, match_probability]
            )
            survival_probs[: min_matches.get(num_compared, 0)] = 0
        assert max_miss_rate / 20 < 1 - survival_probs.sum() <= max_miss_rate


def test_screen_prunes_unlikely_pairs_before_exact_verification():
    base_text = generate_text(1, 200)
    settings = MinHash()
    texts = [
        base_text,
        replace_words(base_text, *range(0, 200, 12)),
        replace_words(base_text, 9, 50, 99, 150),
        replace_words(base_text, 9),
    ]
    (sketches,) = minhash.sketch(settings, table(texts).to_batches())
    tile_columns = {"tile": [0] * 4, "band": [0] * 4, "party": [0, 1, 2, 3]}
    tile_columns |= {
        "probe": [True, False, False, False],
        "target": [False, True, True, True],
    }
    tile = pa.record_batch(sketches.to_pydict() | tile_columns)
    (candidates,) = minhash.screen(settings.rows, settings.least_matches(), [tile])
    assert candidates.select(["doc_id", "partners"]).to_pydict() == {
        "doc_id": [0, 2, 3],
        "partners": [[3, 2], [], []],
    }
