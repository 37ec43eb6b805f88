"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es wh ing ly".split(),
    "de": "sch ein ung keit ber ach ü ö ß tz pf ge ver lich zu ie".split(),
    "ru": "по не ст ра ко ов ли ть мы да жи щу".split(),
}

# Column names the operators use internally, added to test inputs to expose name collisions.
_CONFLICTING_COLUMNS = """id row record bucket task ticket at start count size copies label level part chunk
    shingle position score node tile party weight target kept host tree found""".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def table(rows: Iterable[dict | str | None]) -> pa.Table:
    """Build a documents table from texts or partial rows. ``doc_id`` defaults to the row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return pa.Table.from_pylist(
        [{"doc_id": i} | row for i, row in enumerate(records)], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    return with_conflicting_columns(spark.createDataFrame(table(rows)).coalesce(2))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def write(input_dir: Path, **tables: pa.Table) -> str:
    for table_name, arrow_table in tables.items():
        pq.write_table(arrow_table, input_dir / f"{table_name}.parquet")
    return str(input_dir)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
