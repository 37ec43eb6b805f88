"""Multiset fingerprints match a reference sum of paragraph hash vectors and are additive."""

import random
import re
from hashlib import sha256

import numpy as np
from pytest import approx
from xxhash import xxh64_intdigest

from shopgrade.llm import multiset_hash
from shopgrade.llm.multiset_hash import (
    LANES,
    remove_paragraphs,
    fingerprint,
    add_paragraphs,
    estimate_cosine_similarity,
    spelled,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

SPARK_HASH_SEED = 42


def plain_fingerprint(text):
    seeds = [
        xxh64_intdigest(lane.to_bytes(4, "little"), SPARK_HASH_SEED)
        for lane in range(LANES)
    ]
    total = np.zeros(LANES, np.int64)
    for paragraph in re.findall("[^\r\n]+", text or ""):
        digest = sha256(paragraph.encode()).digest()
        total += (
            np.array([xxh64_intdigest(digest, s) for s in seeds], np.uint64).view("i8")
            >> 48
        )
    return total.astype(">i4").tobytes().hex()


def compute_fingerprints(spark, texts):
    rows = documents(spark, texts).select("doc_id", spelled(fingerprint())).collect()
    return [hex_digest for _, hex_digest in sorted(rows)]


def test_fingerprints_match_reference_implementation(spark):
    long_text = "\n".join(generate_text(i, 40) for i in range(3_000))
    texts = [
        None,
        "",
        "\n",
        " ",
        "one",
        "one",
        "茶 🍵\r\n\r\né",
        "a\na\nb",
        long_text,
        "x" * 2_000_000,
    ]
    assert compute_fingerprints(spark, texts) == list(map(plain_fingerprint, texts))


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    same = compute_fingerprints(spark, ["a\nb\nb", "b\na\nb", "\nb\r\n\r\nb\na\n"])
    different = compute_fingerprints(
        spark, ["a\nb\nb", "a\nb", "a\na\nb", "ab\nb", "", "a\n" * 2**16]
    )
    assert len(set(same)) == 1 and len(set(different)) == len(different)


def test_incremental_update_matches_recompute_despite_lane_overflow(spark):
    repeated_text = "again\n" * 150_000
    rows = [
        ("a\nb\nc", "b", "d\ne", "e\na\nd\nc"),
        ("a", "a", None, None),
        ("", "", repeated_text, repeated_text),
    ]
    edits_df = spark.createDataFrame(
        rows, "old string, gone string, added string, new string"
    )
    updated_fingerprint = remove_paragraphs(
        add_paragraphs(fingerprint("old"), "added"), "gone"
    )
    assert edits_df.select(updated_fingerprint == fingerprint("new")).collect() == [
        (True,)
    ] * len(rows)


def test_apply_edits_is_order_independent(spark):
    rng = random.Random(1)
    paragraphs_by_id = {
        doc_id: [generate_text(i, 3) for i in range(rng.randrange(5))]
        for doc_id in (None, *range(8))
    }
    docs_df = documents(
        spark,
        [
            {"doc_id": doc_id, "text": "\n".join(paragraphs)}
            for doc_id, paragraphs in paragraphs_by_id.items()
        ],
    )
    fingerprints_df = with_conflicting_columns(
        docs_df.withColumn("fingerprint", fingerprint())
    )
    edit_log = [(1, None, None)]
    for doc_id in rng.choices([None, 0, 0, 0, 0, 2, 3, 99], k=300):
        paragraphs = paragraphs_by_id.setdefault(doc_id, [])
        removed = paragraphs.pop(rng.randrange(len(paragraphs))) if paragraphs else None
        paragraphs += (
            added := [
                generate_text(rng.randrange(6), 3) for _ in range(rng.randrange(4))
            ]
        )
        edit_log.append((doc_id, "\n".join(added), removed))
    rng.shuffle(edit_log)
    edits_df = spark.createDataFrame(
        edit_log, "doc_id long, added string, removed string"
    )

    updated_df = multiset_hash.apply_edits(
        fingerprints_df, with_conflicting_columns(edits_df)
    )
    actual = updated_df.select("doc_id", spelled("fingerprint")).collect()
    assert len(actual) == len(paragraphs_by_id)
    assert dict(actual) == {
        doc_id: plain_fingerprint("\n".join(paragraphs))
        for doc_id, paragraphs in paragraphs_by_id.items()
    }
    assert (
        multiset_hash.apply_edits(fingerprints_df.limit(0), edits_df.limit(0)).collect()
        == []
    )


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    def make_text(start):
        return "\n".join(generate_text(i, 5) for i in range(start, start + 20))

    rows = [
        (gap, make_text(start), make_text(start + gap))
        for start in range(0, 2_000, 40)
        for gap in (0, 4, 10, 20)
    ]
    rows += [(-1, None, ""), (-2, "", "a")]
    pairs_df = spark.createDataFrame(rows, "gap int, a string, b string")
    similarity_df = pairs_df.select(
        "gap",
        estimate_cosine_similarity(fingerprint("a"), fingerprint("b")).alias("near"),
    )
    mean_by_gap = dict(similarity_df.groupBy("gap").avg("near").collect())
    assert (mean_by_gap[0], mean_by_gap[-1], mean_by_gap[-2]) == (1, 1, 0)
    assert [mean_by_gap[4], mean_by_gap[10], mean_by_gap[20]] == approx(
        [0.8, 0.5, 0], abs=0.05
    )
    assert similarity_df.filter("near NOT BETWEEN 0 AND 1").isEmpty()


def test_plan_has_no_python_udf_or_shuffle(spark):
    fingerprints_df = documents(spark, ["a"]).select(fingerprint())
    assert not re.search(
        "Python|Exchange",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(spark, []) == []


def test_aggregate_fingerprint_is_independent_of_paragraph_grouping(spark):
    docs_df = documents(spark, ["a\nb", "b", None, "c\na"])
    fingerprints_df = docs_df.select("doc_id", fingerprint(lanes=8).alias("own"))
    agg_expr = multiset_hash.aggregate_fingerprints("own", lanes=8).alias("own")
    expected = documents(spark, ["b\nb\nc\na\na"]).select(fingerprint(lanes=8)).first()
    shards_df = fingerprints_df.groupBy(fingerprints_df.doc_id % 2).agg(agg_expr)
    assert (
        fingerprints_df.agg(agg_expr).first()
        == shards_df.agg(agg_expr).first()
        == expected
    )
    assert fingerprints_df.limit(0).agg(agg_expr).first().own == [0] * 8
