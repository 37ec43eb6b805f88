"""Tests that corrected, compacted or re-exported inputs are never double-counted.

All files are synthetic, and some records are intentionally malformed.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopgrade.cli import main
from shopgrade.definitions import load_definition
from shopgrade.plans.feeds.merges import revenue_daily_merge
from shopgrade.sources.deliveries import RewrittenFileError
from shopgrade.sources.schemas import COLUMNS
from tests.builders import append_file, stopped_before_commit, table
from tests.comparison import assert_matches_sql

HEADER = ",".join(COLUMNS["traffic_daily"])


def make_sales_rows(
    month: int, *amounts: int, loaded_at: str = "2024-06-01"
) -> list[dict]:
    base_row = {"order_date": f"2024-{month:02d}-05", "loaded_at": loaded_at}
    return [base_row | {"order_revenue": amount} for amount in amounts]


def feed(input_dir: Path, *batches: list[dict]) -> str:
    for rows in batches:
        append_file(input_dir, "revenue_facts", rows)
    return str(input_dir)


def write_compacted_table(input_dir: Path, rows: list[dict]) -> str:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table("revenue_facts", rows), input_dir / "revenue_facts.parquet")
    return str(input_dir)


def write_traffic_csv(path: Path, month: int, *visits: object) -> None:
    path.parent.mkdir(exist_ok=True)
    rows = (
        f"shop,2024-{month:02d}-05,main,{n},0,2024-06-01 00:00:00\n" for n in visits
    )
    path.write_text(f"{HEADER}\n{''.join(rows)}")


def test_compacted_feed_is_rejected_until_restated(spark, tmp_path, output):
    def restate_and_verify(input_dir):
        daily_df = revenue_daily_merge(spark, input_dir, output, restate=True)
        assert_matches_sql(
            daily_df.toArrow(), load_definition("revenue_daily_merge"), input_dir
        )
        return set(daily_df.inputFiles())

    january = make_sales_rows(1, *range(40))
    february = [*make_sales_rows(2, 7, 7), {}]
    v1_files = restate_and_verify(feed(tmp_path / "daily", january, february))
    compacted_dir = write_compacted_table(
        tmp_path / "compacted", [*february, *january, *make_sales_rows(3, 1)]
    )
    with pytest.raises(
        RewrittenFileError, match="is gone, but new files hold its rows"
    ):
        revenue_daily_merge(spark, compacted_dir, output)
    v2_files = restate_and_verify(compacted_dir)
    assert v1_files < v2_files and len(v2_files - v1_files) == 1

    write_compacted_table(tmp_path / "compacted", [*january, *make_sales_rows(2, 7, 8)])
    with stopped_before_commit("revenue_daily"):
        restate_and_verify(compacted_dir)
    v3_files = restate_and_verify(compacted_dir)
    assert len(v3_files) == 2 and len(v3_files & v2_files) == 1

    commits = set(Path(output).glob("*/commits/*.json"))
    command = [
        "run",
        "revenue_daily_merge",
        "--input",
        compacted_dir,
        "--output",
        output,
    ]
    assert main(command) == main([*command, "--restate"]) == 0
    assert set(Path(output).glob("*/commits/*.json")) == commits


def test_restatement_supersedes_partially_applied_delivery(spark, tmp_path, output):
    interrupted_dir = feed(
        tmp_path / "lost",
        [*make_sales_rows(1, 1), *make_sales_rows(2, 2, loaded_at="2999-01-01")],
    )
    with stopped_before_commit("revenue_daily", skip=1):
        revenue_daily_merge(spark, interrupted_dir, output)
    snapshot_dir = feed(tmp_path / "whole", make_sales_rows(2, 30))
    with pytest.raises(FileNotFoundError, match="half applied"):
        revenue_daily_merge(spark, snapshot_dir, output)
    revenue_daily_merge(spark, snapshot_dir, output, restate=True)
    daily_df = revenue_daily_merge(
        spark, feed(tmp_path / "whole", make_sales_rows(2, 400)), output
    )
    assert daily_df.select("order_revenue", "source_rows").collect() == [(430, 2)]
