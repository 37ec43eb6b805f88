"""Tests for loading request tabs and workbooks from CSV files as spreadsheets export them.

All downloads are synthetic, and some are intentionally corrupted.
"""

import csv
import random
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pytest import approx

from shopgrade.cli import main
from shopgrade.operators import matching
from shopgrade.plans.scoring import ScoringPlanner
from shopgrade.plans.sheets.downloads import load_workbooks
from shopgrade.plans.sheets.request_refresh import refresh_requests
from shopgrade.sources import csv_files
from shopgrade.sources.csv_files import column_names, detect_csv_layouts, read_cells
from shopgrade.sources.files import list_files_recursive
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.request_sheets import get_changes_since, load_requests
from shopgrade.sources.schemas import SchemaError
from tests import examples
from tests.builders import stopped_before_commit, write_tables

HEADER = "client_id,input_date,tree_name"


def save(path: Path, *lines: str, end: str = "\r\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def write_requests_csv(path: Path, client_ids: str) -> None:
    save(path, HEADER, *(f"{client},," for client in client_ids))


def get_clients_by_request_id(requests_df) -> dict[int, str]:
    return dict(requests_df.select("request_id", "client_id").collect())


def list_commit_files(output: str) -> set[Path]:
    return set(Path(output).glob("*/commits/*.json"))


def test_blank_and_duplicate_headers_are_named_by_position():
    header = ["Day", "day", "", "day", " ", "note", "NOTE", "column_3", "source_file"]
    assert column_names(header, ["day"]) == [
        *("Day_1", "day", "column_3", "day_4", "column_5"),
        *("note", "NOTE_7", "column_3_8", "source_file_9"),
    ]


def test_cell_values_are_preserved_across_line_endings_and_headers(
    spark, tmp_path, output
):
    downloads_dir = tmp_path / "downloads"
    outputs = Outputs(spark, output)
    cells = ["a\r\nb", "a\nb", "a\rb", "a\r", "\r\n"]
    rows = [f'"{cell}", 1 ,"{cell}"' for cell in cells]
    save(downloads_dir / "windows [final].csv", f"\N{BYTE ORDER MARK}{HEADER}", *rows)
    save(downloads_dir / "unix.csv", HEADER, *rows, end="\n")
    save(downloads_dir / "old mac.csv", HEADER, *rows, end="\r")
    save(
        downloads_dir / "blank.csv",
        f"{HEADER},,",
        "full,d,t,,",
        "short,d,t",
        "long,d,t,,,",
    )
    save(
        downloads_dir / "noted.csv",
        f'"Note\n(if any)",a.b,A.B,{HEADER},client_id',
        "1,2,3,first,d,t,x",
    )

    loaded_rows = (
        load_requests(outputs, downloads_dir).select(*HEADER.split(",")).collect()
    )
    unquoted_rows = [(client, "d", "t") for client in ("full", "short", "first")]
    assert Counter(loaded_rows) == Counter(
        [(cell, " 1 ", cell) for cell in cells] * 3 + unquoted_rows
    )
    rejected_df = outputs.table("unreadable_run_requests").read()
    assert rejected_df.select("client_id", "reason").collect() == [
        ("long", "malformed")
    ]


@pytest.mark.parametrize("buffer", [61, 1 << 20])
def test_parsing_mixed_line_endings_matches_csv_module(
    spark, tmp_path, monkeypatch, buffer
):
    monkeypatch.setitem(csv_files._FILE_OPTIONS, "inputBufferSize", buffer)
    csv.field_size_limit(1 << 22)
    rng, expected_rows = random.Random(1), []

    def make_random_cell():
        text = "".join(
            rng.choices('ab ,"#\\\t\r\né🍵', k=rng.choice([0, 1, 2, 3, 9, 300]))
        )
        needs_quotes = text.startswith('"') or set(text) & set(",\r\n")
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    for file_index, line_endings in enumerate([["\n", "\r\n"], ["\r\n", "\n"], ["\r"]]):
        rows = (
            ",".join(make_random_cell() for _ in range(rng.randint(0, 3)))
            for _ in range(15_000)
        )
        rows = [*rows, "long," + "x" * 2_500_000]
        text = (
            HEADER
            + line_endings[0]
            + "".join(row + rng.choice(line_endings) for row in rows)
            + "2025-03-31"
        )
        save(path := tmp_path / f"{file_index}.csv", text, end="")
        with path.open(newline="", encoding="utf-8") as file:
            expected_rows += [
                (*row, "", "")[:3] + (None,) for row in csv.reader(file) if row
            ][1:]

    cells_df = read_cells(
        spark,
        detect_csv_layouts(spark, list_files_recursive(spark, tmp_path)),
        HEADER.split(","),
    )
    actual_rows = [row[:4] for row in cells_df.sort("source_file", "line").collect()]
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual == expected


def test_appending_with_different_line_endings_leaves_existing_rows_unchanged(
    spark, tmp_path, output
):
    tab_path = tmp_path / "downloads" / "tab.csv"
    outputs = Outputs(spark, output)
    save(tab_path, HEADER, "a,2025-03-31,revenue")
    load_requests(outputs, tab_path.parent)
    tab_path.write_bytes(
        tab_path.read_bytes() + b"b,2025-03-31,cohort\nc,2025-03-31,cohort\n"
    )
    load_requests(outputs, tab_path.parent)
    changes_df = get_changes_since(outputs, 1).select(
        "client_id", "tree_name", "change"
    )
    assert sorted(changes_df.collect()) == [
        ("a", "revenue", "kept"),
        ("b", "cohort", "added"),
        ("c", "cohort", "added"),
    ]


def test_download_applies_row_level_changes_to_its_own_tab_only(
    spark, tmp_path, output
):
    downloads_dir = tmp_path / "downloads"
    outputs = Outputs(spark, output)
    write_requests_csv(downloads_dir / "other.csv", "z")
    write_requests_csv(downloads_dir / "edited.csv", "aaabc")
    first_load = get_clients_by_request_id(load_requests(outputs, downloads_dir))

    write_requests_csv(downloads_dir / "edited.csv", "stopped")
    with stopped_before_commit("run_requests"):
        load_requests(outputs, downloads_dir)
    write_requests_csv(downloads_dir / "edited.csv", "dbaba")
    second_load = get_clients_by_request_id(load_requests(outputs, downloads_dir))
    assert sorted(second_load.values()) == list("aabbdz")
    assert sorted(
        client for _, client in first_load.items() & second_load.items()
    ) == list("aabz")
    assert min(second_load.keys() - first_load.keys()) > max(first_load)
    assert sorted(
        get_changes_since(outputs, 1).select("change", "client_id").collect()
    ) == [
        (change, client)
        for change, clients in {"added": "bd", "kept": "aabz", "removed": "ac"}.items()
        for client in clients
    ]

    commits_before = list_commit_files(output)
    for lines, expected_error in [
        (["client_id,tree_name"], "lacks required"),
        ([], "has no header"),
    ]:
        save(downloads_dir / "edited.csv", *lines)
        with pytest.raises(SchemaError, match=f"edited.csv {expected_error}"):
            load_requests(outputs, downloads_dir)
    assert list_commit_files(output) == commits_before

    write_requests_csv(header_only_path := tmp_path / "edited (7).csv", "")
    assert (
        main(
            [
                "requests",
                "--tab",
                "edited",
                "--input",
                str(header_only_path),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert list(
        get_clients_by_request_id(outputs.table("run_requests").read()).values()
    ) == ["z"]


def test_unterminated_quote_is_rejected_without_removing_requests(
    spark, tmp_path, output
):
    tab_path = tmp_path / "tab.csv"
    outputs = Outputs(spark, output)
    save(tab_path, HEADER, 'a,5" disk,', '"b ""B""",,', "c,,")
    assert sorted(
        get_clients_by_request_id(load_requests(outputs, tab_path)).values()
    ) == ["a", 'b "B"', "c"]
    commits_before = list_commit_files(output)
    for unterminated_tail in ('"b ""B""', '"b,,\r\nc,,\r\n', 'b,,"'):
        save(tab_path, f"{HEADER}\r\na,,\r\n{unterminated_tail}", end="")
        with pytest.raises(SchemaError, match="tab.csv ends inside a quoted cell"):
            load_requests(outputs, tab_path)
    assert list_commit_files(output) == commits_before


def test_downloads_are_deduplicated_by_content(spark, tmp_path, output):
    outputs = Outputs(spark, output)
    write_requests_csv(tmp_path / "monday" / "tab.csv", "aab")
    initial = get_clients_by_request_id(load_requests(outputs, tmp_path / "monday"))
    commits_before = list_commit_files(output)
    for file_name in ("tab.csv", "tab (1).csv"):
        write_requests_csv(tmp_path / "tuesday" / file_name, "aba")
    assert (
        get_clients_by_request_id(load_requests(outputs, tmp_path / "tuesday"))
        == initial
        and list_commit_files(output) == commits_before
    )

    write_requests_csv(renamed_path := tmp_path / "wednesday" / "renamed.csv", "aab")
    assert get_clients_by_request_id(load_requests(outputs, renamed_path)) == initial
    shutil.copy(renamed_path, renamed_path.with_name("backup.csv"))
    write_requests_csv(renamed_path, "aabc")
    updated = get_clients_by_request_id(
        load_requests(outputs, f"{renamed_path.parent}/*.csv")
    )
    assert initial.items() < updated.items() and sorted(updated.values()) == list(
        "aabc"
    )


def test_many_duplicate_rows_are_matched_one_to_one(spark, monkeypatch):
    monkeypatch.setattr(matching, "_IDS_PER_STRETCH", 7)
    old_df = spark.range(100).selectExpr("id", "id < 80 AS cell")
    new_df = spark.range(100, 200).selectExpr("id", "id < 130 AS cell")
    changes = dict(
        matching.match_rows(old_df, new_df, ["cell"], "id").drop("cell").collect()
    )
    assert changes == (
        dict.fromkeys(range(100), "kept")
        | dict.fromkeys(range(30, 80), "removed")
        | dict.fromkeys(range(150, 200), "added")
    )


def test_refresh_syncs_scores_with_request_tab_after_interruption(
    spark, tmp_path, output
):
    input_dir = write_tables(tmp_path / "input", **examples.SHOP_TABLES)
    downloads_dir = tmp_path / "downloads"

    def refresh(*scorecards):
        save(
            downloads_dir / "tab.csv",
            HEADER,
            *(f"shop,{examples.TODAY},{s}" for s in scorecards),
        )
        changes_df = refresh_requests(spark, input_dir, downloads_dir, output)
        return {row.tree_name: row[4:] for row in changes_df.collect()}

    def count_detail_rows(scorecard):
        return (
            Outputs(spark, output).table(f"current_{scorecard}_detail").read().count()
        )

    revenue_score = approx(examples.REVENUE_SCORE)
    marketing_score = approx(examples.MARKETING_SCORE)
    assert refresh("revenue", "typo") == {
        "revenue": (0, 1, 0, revenue_score),
        "typo": (0, 1, 0, None),
    }
    with stopped_before_commit("current_scores"):
        refresh()
    assert (
        refresh("revenue") == {"revenue": (0, 1, 0, revenue_score)}
        and count_detail_rows("revenue") == 6
    )
    assert refresh("marketing") == {
        "revenue": (0, 0, 1, None),
        "marketing": (0, 1, 0, marketing_score),
    }
    assert (count_detail_rows("revenue"), count_detail_rows("marketing")) == (0, 5)

    commits_before = list_commit_files(output)
    command = [
        "refresh",
        "--input",
        input_dir,
        "--downloads",
        str(downloads_dir),
        "--output",
        output,
    ]
    assert main(command) == 0 and list_commit_files(output) == commits_before
    (downloads_dir / "tab.csv").rename(downloads_dir / "tab (1).csv")
    assert (
        main([*command, "--tab", "tab"]) == 0
        and list_commit_files(output) == commits_before
    )


def test_workbooks_are_loaded_validated_and_replaced_per_tab(spark, tmp_path, output):
    outputs = Outputs(spark, output)
    url = "https://sheets.example/a b"
    url_partition = "url=https%3A%2F%2Fsheets.example%2Fa%20b"
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    save(
        first_dir / "production_agents.csv",
        "url,,super_agent",
        f"{url},,revenue",
        "draft,,revenue",
    )
    save(
        first_dir / url_partition / "variable_rankings.csv",
        "rank,date_field,weight,column_name",
        "1,x,1,aov",
    )
    save(
        first_dir / url_partition / "date_fields_rankings.csv",
        "date_field,weight,rank",
        "DoD PD,50%,1",
    )
    save(
        first_dir / url_partition / "data_partitions_rankings.csv",
        "partition,weight,rank",
    )
    save(first_dir / url_partition / "notes.csv", "who,what", "me,hello")
    draft_lines = ["column_name,weight,rank", ",,", '" a\r\n",1,x']
    save(first_dir / "url=draft" / "variable_rankings.csv", *draft_lines)
    loaded_df = load_workbooks(outputs, first_dir).sort(
        "source", "url", "tab", "row_no"
    )
    assert loaded_df.select("row_no", "cells", "problem").collect() == [
        (1, ["", "", ""], "bad_weight"),
        (2, [" a\r\n", "1", "x"], "bad_rank"),
        (1, ["DoD PD", "50%", "1"], None),
        (1, ["aov", "1", "1"], None),
        (2, ["revenue", "draft"], None),
        (1, ["revenue", url], None),
    ]
    assert outputs.table("missing_tabs").read().collect() == [
        ("revenue", url, "variable_scoring")
    ]

    commits_before = list_commit_files(output)
    bands_header = "column_name,low_interval,high_interval,grade"
    save(
        second_dir / url_partition / "date_fields_rankings.csv",
        "date_field,weight,rank",
        "MTD PY,1,1",
    )
    for lines, expected_error in [
        (["grade"], "lacks required"),
        ([bands_header, "aov,1,000,inf,A"], "row 1"),
    ]:
        save(second_dir / url_partition / "variable_scoring.csv", *lines)
        with pytest.raises(SchemaError, match=expected_error):
            load_workbooks(outputs, second_dir)
    assert list_commit_files(output) == commits_before

    save(
        second_dir / url_partition / "variable_scoring.csv",
        bands_header,
        'aov,"1,000",inf,A',
    )
    assert main(["workbooks", "--input", str(second_dir), "--output", output]) == 0
    workbook = ScoringPlanner.open(spark, output).workbook("revenue")
    assert (workbook.metrics, workbook.windows) == ((("aov", 1, 1),), {"MTD PY": 1})
    assert workbook.bands == {("variable_scoring", "aov"): [(1000, "A")]}
    assert outputs.table("missing_tabs").read().isEmpty()
    assert outputs.table("workbook_problems").read().count() == 2
