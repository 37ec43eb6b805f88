"""End-to-end corpus pipeline tests, with each stage consuming the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shopgrade.sources import workspace
from shopgrade.sources.workspace import materialize
from tests.llm.corpus import documents, replace_words, generate_text, table, write

BENCHMARK = pa.table({"item_id": [1], "text": [generate_text(99, 20)]})


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean_docs = [
        {"text": generate_text(i, 100, lang), "lang": lang, "source": source}
        for i, (lang, source) in enumerate([("en", "a")] * 10 + [("de", None)] * 10)
    ]
    first_text = clean_docs[0]["text"]
    rejected_texts = [
        None,
        "",
        "1 2 3",
        first_text,
        replace_words(first_text, 50),
        f"{generate_text(99, 20)} " * 5_000,
    ]
    id_edge_cases = [
        clean_docs[1] | {"doc_id": 1},
        {"doc_id": None, "text": generate_text(77, 50)},
    ]
    docs_df = documents(spark, clean_docs + rejected_texts + id_edge_cases)
    input_dir = write(tmp_path, benchmark=BENCHMARK)
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, input_dir))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert id_counts["language_id"] == Counter([*range(20), 23, 24, 25, 1, None])
    assert id_counts["near_dedup"] == Counter([*range(20), 25])
    assert id_counts["decontamination"] == Counter(range(20))
    # The source with weight 5 is capped at 2,000 of the 3,000 words, leaving 1,000 for the other.
    assert (
        id_counts["mixing"]
        == id_counts["sharding"]
        == Counter([*range(10), *range(20)])
    )
    assert docs_df.columns == [*columns, "shard", "slot"]
    assert docs_df.select("shard", "slot").distinct().count() == 30


def test_writes_parquet_shards_with_at_most_two_intermediate_copies(
    spark, tmp_path, monkeypatch
):
    def count_corpus_copies():
        files = (tmp_path / "shared").glob("*/rows/*.parquet")
        return len(
            {file.parent for file in files if "text" in pq.read_schema(file).names}
        )

    def write_spy(df, folder):
        result = original_write(df, folder)
        copy_counts.append(count_corpus_copies())
        return result

    copy_counts = []
    original_write = workspace._written
    monkeypatch.setattr(workspace, "_written", write_spy)
    monkeypatch.setattr(
        workspace, "_shared_folder", lambda spark: str(tmp_path / "shared")
    )
    docs_table = table({"text": generate_text(i, 50), "lang": "en"} for i in range(10))
    input_dir = write(tmp_path, documents=docs_table, benchmark=BENCHMARK)
    corpus_pipeline.write(spark, input_dir, str(tmp_path / "shards"))
    assert (max(copy_counts), count_corpus_copies()) == (2, 0)
    shards_table = pq.read_table(tmp_path / "shards")
    assert len(shards_table) == len(shards_table["shard"].unique()) == 15
    assert set(shards_table["text"].to_pylist()) == set(docs_table["text"].to_pylist())


def test_empty_input_produces_no_shards(spark, tmp_path):
    input_dir = write(tmp_path, documents=table([]), benchmark=BENCHMARK)
    assert corpus_pipeline.run(spark, input_dir).collect() == []
