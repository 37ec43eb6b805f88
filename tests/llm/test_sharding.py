"""Shards contain every row exactly once, in Fisher-Yates shuffle order."""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopgrade.llm import sharding
from shopgrade.llm.queries import document_shards, read_table
from tests.llm.corpus import collect_by_id, documents, table, write


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_single_bucket_matches_fisher_yates_shuffle(spark):
    docs_df = spark.range(0, 200, 1, 2).selectExpr("id AS doc_id", "'' AS text")
    order = [
        row.doc_id for row in docs_df.sort(F.expr("xxhash64(7, doc_id, 0)")).collect()
    ]
    swaps = docs_df.selectExpr(
        "doc_id", "pmod(xxhash64(7, 0L, doc_id), doc_id + 1)"
    ).collect()
    for step, swap_index in sorted(swaps):
        order[step], order[swap_index] = order[swap_index], order[step]
    shuffled_rows = sharding.shuffle_into_shards(docs_df, 1, seed=7).collect()
    assert [
        row.doc_id for row in sorted(shuffled_rows, key=lambda row: row.slot)
    ] == order


def test_multiple_buckets_and_shards_match_reference_shuffle(spark):
    docs_df = spark.range(0, 203, 1, 2).selectExpr("id AS doc_id", "'' AS text")
    hashed_ids = sorted(
        docs_df.selectExpr("xxhash64(7, doc_id, 0)", "doc_id").collect()
    )
    steps_df = spark.range(7 * 203).selectExpr(
        "id div 203 AS bucket", "id % 203 AS step"
    )
    swap_hashes = steps_df.selectExpr(
        "struct(bucket, step)", "xxhash64(7, bucket, step)"
    ).collect()
    order, swap_hashes = [], dict(swap_hashes)
    for bucket in range(7):
        doc_ids = [doc_id for row_hash, doc_id in hashed_ids if row_hash % 7 == bucket]
        for step in range(len(doc_ids)):
            swap_index = swap_hashes[bucket, step] % (step + 1)
            doc_ids[step], doc_ids[swap_index] = doc_ids[swap_index], doc_ids[step]
        order += doc_ids
    shuffled_rows = (
        sharding.shuffle_into_shards(docs_df, 4, seed=7, bucket_rows=30)
        .sort("slot")
        .collect()
    )
    shards = [
        [row.doc_id for row in shuffled_rows if row.shard == shard]
        for shard in range(4)
    ]
    assert shards == [order[:51], order[51:102], order[102:153], order[153:]]


def test_files_are_in_slot_order_regardless_of_partitioning(spark, configure, tmp_path):
    docs_df = spark.range(0, 3001, 1, 2).selectExpr(
        "id AS doc_id", "'the same text' AS text"
    )
    sharded_rows = sharding.shuffle_into_shards(docs_df, 4, bucket_rows=50).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 4)
    order = [
        row.doc_id
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert abs(np.corrcoef(order, range(3001))[0, 1]) < 0.06

    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    resharded_df = sharding.shuffle_into_shards(
        docs_df.repartition(3), 4, bucket_rows=50
    )
    sharding.write_shards(resharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
    ] == order


def test_duplicate_rows_and_null_ids_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_COPIES_PER_TASK", 70)
    rows = (
        [{"doc_id": 1, "text": "hot"}] * 300 + [{"doc_id": None}] * 5 + ["other"] * 300
    )
    docs_df = documents(spark, rows).selectExpr(
        "*", "'old' AS shard", "map(1, 2) AS `a.b`"
    )
    sharded_rows = sharding.shuffle_into_shards(docs_df, 3, bucket_rows=20).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 3)
    assert Counter(row.text for row in sharded_rows) == {
        "hot": 300,
        None: 5,
        "other": 300,
    }
    assert {(row.record, row.bucket, row["a.b"][1]) for row in sharded_rows} == {
        ("mine", "mine", 2)
    }
    assert all(
        70 < n < 130
        for n in Counter(r.shard for r in sharded_rows if r.text == "hot").values()
    )


def test_handles_edge_case_texts_without_python_udfs(spark, tmp_path, capsys):
    texts = [None, "", "é", "long " * 400_000]
    sharded_df = document_shards(spark, write(tmp_path, documents=table(texts)))
    rows_by_id = collect_by_id(sharded_df)
    assert [rows_by_id[i].size for i in range(4)] == [16, 16, 18, 2_000_016]
    checksums = [crc32(text.encode()) for text in texts[1:]]
    assert [rows_by_id[i].text_crc32 for i in range(4)] == [None, *checksums]
    assert_shards_balanced_and_contiguous(rows_by_id.values(), 40)
    sharded_df.explain()
    sharding.shuffle_into_shards(read_table(spark, tmp_path, "documents"), 40).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)


def test_write_shards_round_trips_all_rows(spark, tmp_path):
    docs_df = documents(
        spark, [None, "", "two\nlines", "é", {"doc_id": 3, "text": "é"}]
    )
    written_df = sharding.write_shards(
        sharding.shuffle_into_shards(docs_df, 2), str(tmp_path / "shards")
    )
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(
        docs_df.collect()
    )
    assert_shards_balanced_and_contiguous(written_df.collect(), 2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert sharding.shuffle_into_shards(documents(spark, []), 3).collect() == []
    assert document_shards(spark, write(tmp_path, documents=table([]))).collect() == []
