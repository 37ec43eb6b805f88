"""Test that benchmark contamination is detected with no false positives or false negatives."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from shopgrade.llm import decontamination
from shopgrade.llm.definitions import BENCHMARK_OVERLAP_SQL
from shopgrade.llm.frames import salted_join
from shopgrade.llm.queries import benchmark_overlap
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
    write,
)


def items(rows):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [{"item_id": i, "text": text} for i, text in rows], schema
    )


def compute_contamination(spark, texts, benchmark):
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items(benchmark)).coalesce(1)
    )
    return collect_by_id(
        decontamination.measure_contamination(documents(spark, texts), benchmark)
    )


def test_spans_and_contamination_flags_match_hand_computed_values(spark):
    item_text = generate_text(1, 13)
    benchmark = [
        (10, item_text),
        (9, f"{item_text} more"),
        (9, item_text),
        (2, "Two, words"),
    ]
    texts = [
        f"{generate_text(2, 247)} {item_text.upper().replace(' ', ' -- ')}",
        f"{item_text} {generate_text(2, 248)}",
        replace_words(item_text, 12),
        "two words two words; two other words, two_words",
        f"{generate_text(3, 200_000)} nameless",
        None,
        {"doc_id": None, "text": item_text},
        {"doc_id": 5, "text": None},
    ]
    actual = compute_contamination(
        spark, texts, [*benchmark, (3, None), (4, "?!"), (None, "nameless")]
    )
    assert {i: tuple(row)[1:] for i, row in actual.items()} == {
        0: (260, [(247, 260)], 13, ["10", "9"], True),
        1: (261, [(0, 13)], 13, ["10", "9"], False),
        2: (13, [], 0, [], False),
        3: (9, [(0, 4), (7, 9)], 6, ["2"], True),
        4: (200_001, [(200_000, 200_001)], 1, [], False),
        5: (0, [], 0, [], False),
    }


def test_results_are_exact_with_small_vocabulary_and_saturated_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    rng = random.Random(2)

    def random_text(length):
        return " ".join(rng.choices(["a", "É", "é"], [6, 3, 1], k=length))

    benchmark = items(
        enumerate(random_text(length) for length in (3, 4, 5, 8, 12, 13, 14, 30, 60))
    )
    docs = table([random_text(rng.randrange(150)) for _ in range(100)])
    input_dir = write(tmp_path, documents=docs, benchmark=benchmark)
    assert_matches_sql(
        benchmark_overlap(spark, input_dir).toArrow(), BENCHMARK_OVERLAP_SQL, input_dir
    )


def test_empty_tables(spark):
    assert compute_contamination(spark, ["a text"], []) == {0: (0, 2, [], 0, [], False)}
    assert compute_contamination(spark, [], [(1, "an item")]) == {}


def test_sample_data_matches_reference_sql(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    assert_matches_sql(
        benchmark_overlap(spark, input_dir).toArrow(), BENCHMARK_OVERLAP_SQL, input_dir
    )


def test_item_matching_every_document_does_not_skew_partitions(
    spark, configure, monkeypatch
):
    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        partition_sizes.append(
            [
                row[1]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return joined_df

    partition_sizes = []
    monkeypatch.setattr(decontamination, "salted_join", salted_join_spy)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    actual = compute_contamination(
        spark, [f"w{i} the w{i}" for i in range(600)], [(7, "The")]
    )
    assert [(row.n_hit, row.items) for row in actual.values()] == [(1, ["7"])] * 600
    assert [sum(sizes) for sizes in partition_sizes] == [600, 600] and max(
        map(max, partition_sizes)
    ) < 300
