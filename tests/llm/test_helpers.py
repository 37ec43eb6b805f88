"""Test the tokenization, batching and DataFrame helpers shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopgrade.llm import frames
from shopgrade.llm.batches import slice_batches, rebatch_by_key
from shopgrade.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = st.sampled_from([*"aB \n\x00_É ", "longword", "z" * 47])
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6
)
WORD_PATTERNS = {
    WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[a-z0-9\x80-\xff]+",
}


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
def test_ngram_hashes_match_iff_words_match(texts, separators):
    words = split_words(
        pa.array(["sliced off", *texts], pa.string()).slice(1), separators
    )
    expected = [
        re.findall(WORD_PATTERNS[separators], (text or "").encode().lower())
        for text in texts
    ]
    assert words.counts().tolist() == [len(text) for text in expected]
    assert words.spelled(np.arange(len(words.hashes))).to_pylist() == sum(expected, [])
    ngrams = [
        tuple(text[max(i - 2, 0) : i + 1])
        for text in expected
        for i in range(len(text))
    ]
    hashes = words.grams(3)[-1].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_slice_batches_does_not_split_rows():
    batch = pa.record_batch({"text": ["a" * 3000, None, "", "b" * 600, "c"]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], size=1000))
    assert len(slices) == 3 and pa.concat_batches(slices) == batch


def test_rebatch_by_key_does_not_split_groups():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4])]
    keys = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert keys == [[1, 1, 1], [2, 2, 3], [4]]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    rows = [
        {"doc_id": i, "text": text}
        for i, text in [(1, "a"), (1, "b"), (None, "c"), (2, None)]
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = frames.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_sample_texts_fills_per_label_quota_without_exceeding_it(spark):
    rows = [{"text": generate_text(i, 10), "lang": "common"} for i in range(2000)]
    rows += [{"text": "few", "lang": "rare"}, {"text": "x" * 9000, "lang": "long"}]
    labelled_df = documents(spark, rows).selectExpr("lang AS label", "text")
    sample = frames.sample_texts(labelled_df, 15_000).collect()
    sizes = {
        label: sum(len(r.text) for r in sample if r.label == label)
        for label, _ in sample
    }
    assert 4_000 < sizes.pop("common") <= 5_000 and sizes == {"rare": 3, "long": 9000}


def test_sample_texts_respects_size_limit_with_duplicates(spark):
    texts_df = documents(
        spark, [generate_text(i, 10) for i in range(300)] + ["x" * 4_990]
    ).select("text")
    hash_sorted_df = texts_df.filter("length(text) < 200").sort(
        F.expr("xxhash64(0, text) >>> 2")
    )
    first, _, third = (row.text for row in hash_sorted_df.take(3))
    duplicates_df = spark.range(40_000).select(
        F.when(F.expr("id % 2 = 0"), first).otherwise(third)
    )
    baseline, with_duplicates = (
        sorted(row.text for row in frames.sample_texts(labelled_df, 5_000).collect())
        for labelled_df in (
            df.withColumn("label", F.lit(0))
            for df in (texts_df, texts_df.union(duplicates_df))
        )
    )
    assert baseline == with_duplicates and {first, third} < set(baseline)
    assert 4_900 < sum(map(len, baseline)) <= 5_000


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(3_000).selectExpr("id", "if(id < 10, id, 0) AS key")
    lookup_df = spark.range(8).selectExpr("id % 4 AS key", "id AS value")
    joined_df = frames.salted_join(skewed_df, lookup_df, "key", "id")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2_400
    )
