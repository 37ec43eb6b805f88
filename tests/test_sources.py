"""Tests for input validation, published tables and the export loader."""

import json
import random
import shutil
from collections import Counter
from decimal import Decimal

import pytest

from shopgrade.cli import main
from shopgrade.plans.feeds.quality import get_flagged_rows
from shopgrade.plans.scoring import ScoringPlanner
from shopgrade.sources.files import compute_file_digests
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.request_sheets import load_requests
from shopgrade.sources.schemas import COLUMNS, SchemaError, conform_to_schema
from tests.builders import parse_date, instant, stopped_before_commit, write_tables

HEADER = ",".join(COLUMNS["traffic_daily"])


def collect_row_multiset(df):
    return Counter(tuple(row.items()) for row in df.toArrow().to_pylist())


def test_rejects_missing_column_or_incompatible_type(spark, awkward):
    traffic_df = Inputs(spark, awkward).read("traffic_daily")
    with pytest.raises(SchemaError, match="lacks required columns: visits"):
        conform_to_schema(traffic_df.drop("visits"), "traffic_daily")
    with pytest.raises(SchemaError, match="client_id is int"):
        conform_to_schema(
            traffic_df.selectExpr("* EXCEPT (client_id)", "7 AS client_id"),
            "traffic_daily",
        )


def test_casts_compatible_types(spark):
    spend_df = spark.sql("""
        SELECT 'shop' client_id, '' storefront, '' country, '' product_line, '' marketing_channel,
               TIMESTAMP_NTZ '2024-03-06 01:00:00' loaded_at, 'kept' extra, *
        FROM VALUES ('3/5/2024', 1.25D), ('soon', double('NaN')) AS t(order_date, marketing_spend)
    """)
    valid_row, invalid_row = (
        conform_to_schema(spend_df, "channel_spend").toArrow().to_pylist()
    )
    assert (valid_row["order_date"], valid_row["marketing_spend"]) == (
        parse_date("2024-03-05"),
        Decimal("1.25"),
    )
    assert (valid_row["loaded_at"], valid_row["extra"]) == (
        instant("2024-03-06T01:00"),
        "kept",
    )
    assert invalid_row["order_date"] is None and invalid_row["marketing_spend"] is None


def test_reads_sheet_from_csv_export(spark, tmp_path):
    (tmp_path / "scorecard_routes.csv").write_text(
        'route_id,super_agent,url\n1,"a,b",\n'
    )
    assert Inputs(spark, str(tmp_path)).read("scorecard_routes").collect() == [
        (1, "a,b", "")
    ]


def test_workbook_import_loads_each_tab_and_replaces_existing_rows(spark, tmp_path):
    tabs_dir = tmp_path / "tabs"
    data_dir = str(tmp_path)
    tabs_dir.mkdir()
    (tmp_path / "scorecard_routes.csv").write_text(
        "route_id,super_agent,url\n1,revenue,live\n"
    )
    (tabs_dir / "variable_rankings.csv").write_text(
        "rank,column_name,weight,note\n1,aov,25%,\n"
    )
    (tabs_dir / "data_partitions_rankings.csv").write_text(
        "partition,weight,rank\nNew One-Off,1,2\n"
    )
    bands_path = tabs_dir / "variable_scoring.csv"
    bands_path.write_text(
        'column_name,low_interval,high_interval,grade\naov,"$1,000",inf,A\n'
    )
    for url in ("live", "draft", "live"):
        assert (
            main(["workbook", url, "--input", str(tabs_dir), "--output", data_dir]) == 0
        )

    workbook = ScoringPlanner.open(spark, data_dir).workbook("revenue")
    assert (workbook.metrics, workbook.segments) == (
        (("aov", 0.25, 1),),
        (("New One-Off", 1, 2),),
    )
    assert workbook.bands == {("variable_scoring", "aov"): [(1000, "A")]}
    assert (
        Inputs(spark, data_dir)
        .read("config_weights")
        .select("weight_id")
        .distinct()
        .count()
        == 4
    )
    bands_path.write_text("column_name,grade\n")
    assert (
        main(["workbook", "live", "--input", str(tabs_dir), "--output", data_dir]) == 1
    )


def test_flagged_rows_list_all_failed_checks(spark, tmp_path):
    valid_row = {"order_date": "2020-01-01", "visits": 1, "total_purchasers": 1}
    invalid_row = valid_row | {"visits": -1, "loaded_at": "2020-01-05"}
    input_dir = write_tables(
        tmp_path, traffic_daily=[valid_row, invalid_row, invalid_row, {}]
    )
    flagged_df = get_flagged_rows(
        Inputs(spark, input_dir).read("traffic_daily"), "traffic_daily"
    )
    assert sorted(flagged_df.select("copies", "reasons").collect()) == [
        (1, ["undated", "null_measure"]),
        (2, ["repeated", "negative", "late"]),
    ]


def test_interrupted_write_leaves_table_unchanged(spark, output):
    outputs = Outputs(spark, output)
    outputs.publish("numbers", spark.range(3))
    with stopped_before_commit("numbers"):
        outputs.publish("numbers", spark.range(5))
    assert outputs.table("numbers").read().count() == 3
    assert outputs.publish("numbers", spark.range(7)).count() == 7
    assert len(outputs.table("numbers").retired_folders()) == 2


def test_overwrite_retires_only_the_replaced_partition(spark, output):
    table = Outputs(spark, output).table("numbers", "id % 2")
    table.write(spark.range(4))
    table.write(spark.range(1), replacing=["0"])
    (retired_dir,) = table.retired_folders()
    assert retired_dir.endswith("/part=0")
    assert not any(retired_dir in file for file in table.read().inputFiles())


def test_request_exports_are_loaded_verbatim_and_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "downloads"
    outputs = Outputs(spark, output)
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "tree_name,note,input_date,client_id\nrevenue,x, 3/5 ,007\n,,,\n,,,\n"
    )
    # All filters except the first are intentionally malformed.
    (input_dir / "b.csv").write_text(
        "client_id,input_date,tree_name,filters\n"
        '"a,""b""\n茶",,,"[null,{""column_name"":""country"",""allowed"":[""US"",null]}]"\n'
        'c,,,country = US\nd,,,"[{""column_name"":""country"",""allowed"":""US""}]"\ne,,,[]}\n'
    )
    with stopped_before_commit("run_requests"):
        load_requests(outputs, input_dir)
    (input_dir / "c.csv").write_text("client_id,input_date,tree_name\nlater,,\n")
    load_requests(outputs, input_dir)
    assert main(["requests", "--input", str(input_dir), "--output", output]) == 0

    requests = Inputs(spark, output).read("run_requests").collect()
    assert len({row.request_id for row in requests}) == len(requests)
    assert sorted(row[1:5] for row in requests) == [
        ("", "", "", None),
        ("", "", "", None),
        ("007", " 3/5 ", "revenue", None),
        ('a,"b"\n茶', "", "", [None, ("country", ["US", None])]),
        ("later", "", "", None),
    ]
    rejected_df = (
        outputs.table("unreadable_run_requests").read().select("client_id", "reason")
    )
    assert (
        dict(rejected_df.collect()) == dict.fromkeys("cde", "bad_filters")
        and rejected_df.count() == 3
    )
    (input_dir / "d.csv").write_text("client_id,tree_name\nshop,revenue\n")
    with pytest.raises(SchemaError, match="d.csv lacks required columns: input_date"):
        load_requests(outputs, input_dir)


def test_second_concurrent_writer_fails_with_commit_conflict(spark, output):
    first_writer, second_writer = (
        Outputs(spark, output).table("numbers") for _ in range(2)
    )
    first_writer.replace(spark.range(3))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(5))


def test_file_digest_depends_on_content_not_input_splits(spark, tmp_path, configure):
    content = random.Random(0).randbytes(100_000)
    files = {
        "a": content,
        "b": content,
        "c": content[:50_000] + b"x" + content[50_001:],
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths = [str(tmp_path / name) for name in files]
    a, b, c = unsplit_digests = sorted(compute_file_digests(spark, paths).collect())
    configure("spark.sql.files.maxPartitionBytes", 9_973)
    assert (
        sorted(compute_file_digests(spark, paths).collect()) == unsplit_digests
        and a.digest == b.digest != c.digest
    )
