"""Tests for query plan properties that affect scalability on a cluster."""

import datetime
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from shopgrade.jobs import JOBS
from shopgrade.operators import stretches, workbooks
from shopgrade.operators.grading import with_grade
from shopgrade.operators.ledger import PrefixSumTable
from shopgrade.operators.marketing import DAILY_KEY, encode_channel_spend, spend_mix
from shopgrade.operators.metrics import SCORECARDS
from shopgrade.operators.postings import encode_measures
from shopgrade.operators.workbooks import Workbook
from shopgrade.plans.scoring import FEEDS_BY_SCORECARD, ScoringPlanner
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.workspace import materialize, staged
from tests.builders import append_file, write_tables
from tests.examples import SHOP_TABLES, make_records

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


def get_explain_output(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def get_executed_plan(df, capsys):
    """Run the query and return its final plan, in which a reused shuffle appears only once."""
    df.collect()
    return get_explain_output(df, capsys).partition("Initial Plan")[0]


def get_max_method_size(df, capsys):
    df.collect()
    return max(
        map(
            int,
            re.findall(
                r"maxMethodCodeSize:(\d+)", get_explain_output(df, capsys, "codegen")
            ),
        )
    )


@pytest.mark.parametrize("scorecard", SCORECARDS)
def test_full_workbook_scans_each_feed_once_and_stays_under_jit_limit(
    spark, awkward, configure, capsys, scorecard
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    planner = ScoringPlanner.open(spark, awkward)
    detail_df = planner.detail(scorecard, planner.runs(scorecard))
    plan = get_executed_plan(detail_df, capsys)
    assert {
        plan.count(f"{feed}.parquet") for feed in FEEDS_BY_SCORECARD[scorecard]
    } == {1}
    assert not re.search("Python|Pandas|NestedLoop|Cartesian|SinglePartition", plan)
    assert get_max_method_size(detail_df, capsys) < JIT_METHOD_SIZE_LIMIT


def test_scans_prune_columns_unused_by_workbook(spark, tmp_path, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 2000)
    planner = ScoringPlanner.open(spark, write_tables(tmp_path, **SHOP_TABLES))
    plan = get_explain_output(
        planner.detail("revenue", planner.runs("revenue")), capsys
    )
    (scan,) = [line for line in plan.splitlines() if "revenue_facts.parquet" in line]
    assert (
        "order_refund" in scan
        and "total_costs" not in scan
        and "storefront" not in scan
    )


def test_daily_scores_scan_facts_once_and_stay_under_jit_limit(
    spark, awkward, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    scores_df = JOBS["daily_marketing_scores"](spark, awkward)
    assert get_explain_output(scores_df, capsys).count("marketing_facts.parquet") == 1
    assert get_max_method_size(scores_df, capsys) < JIT_METHOD_SIZE_LIMIT


def test_band_lookup_avoids_checked_arithmetic(spark, capsys):
    bands = {("tab", "mer"): list(zip([1.0, 2.0, 3.0, 4.0, 5.0], "FDCBA", strict=True))}
    workbook = Workbook(formulas={"cpa": None, "mer": None}, bands=bands)
    df = materialize(
        spark.range(0, 7, 1, 1).selectExpr("1 AS metric_no", "double(id) AS value")
    )
    graded_df = with_grade(df, workbook, "tab", "value")
    assert [row.grade for row in graded_df.collect()] == [None, *"FDCBAA"]
    assert not re.search(
        "addExact|multiplyExact", get_explain_output(graded_df, capsys, "codegen")
    )


def test_requested_runs_are_counted_once(spark, tmp_path, monkeypatch):
    planner = ScoringPlanner.open(spark, write_tables(tmp_path, **SHOP_TABLES))
    monkeypatch.setattr(
        stretches, "are_few", lambda runs_df: pytest.fail("counted again")
    )
    for scorecard in SCORECARDS:
        planner.detail(scorecard, planner.runs(scorecard))


def test_prefix_sums_stay_compact_and_exact_with_outlier_dates(spark, tmp_path):
    rng = Random(3)
    max_ordinal = datetime.date.max.toordinal()
    ordinals = {
        1,
        1024,
        1025,
        3073,
        max_ordinal,
        *(738_000 + rng.randrange(9000) for _ in range(8)),
    }
    sales = {datetime.date.fromordinal(n): 2**i for i, n in enumerate(ordinals)}
    facts = make_records("order_date order_revenue", *sales.items(), (None, 7))
    facts_df = Inputs(spark, write_tables(tmp_path, revenue_facts=facts)).read(
        "revenue_facts"
    )
    prefix_sums = PrefixSumTable.build(
        encode_measures(facts_df, DAILY_KEY, ["order_revenue"])
    )
    assert (
        prefix_sums.rows.selectExpr("size(page_of) + size(entry_of_day)").first()[0]
        < 25_000
    )

    offsets = (-5000, -1, 0, 1, 1024, 5000)
    lookup_ordinals = {
        min(max(n + offset, 1), max_ordinal) for n in ordinals for offset in offsets
    }
    days = [datetime.date.fromordinal(n) for n in lookup_ordinals]
    lookups_df = prefix_sums.rows.withColumn(
        "day", F.explode(F.lit([str(day) for day in days]))
    )
    actual = lookups_df.selectExpr(
        "day", prefix_sums.sum_through("order_revenue", "date(day)")
    ).collect()
    assert dict(actual) == {
        str(day): sum(v for d, v in sales.items() if d <= day) for day in days
    }


def test_client_with_many_channels_is_distributed_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    spend_df = spark.range(0, 100_010, 1, 2).selectExpr(
        "'shop' AS client_id",
        "DATE'2024-03-15' AS order_date",
        "string(id) AS marketing_channel",
        "if(id < 10, 90000L, 1L) AS marketing_spend",
    )
    run_df = spark.sql("SELECT 'shop' AS client_id, DATE'2024-03-15' AS as_of")
    mix_df = spend_mix(
        encode_channel_spend(spend_df), run_df, Workbook(windows={"DoD PD": 1})
    )
    actual = mix_df.selectExpr(
        "variable", "currentvalue", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (f"spend_mix_{i}", 0.09) for i in range(10)
    ]
    assert len({row.task for row in actual}) > 4


def test_config_row_limit_ignores_unused_workbooks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "MAX_CONFIGURATION_ROWS", 100)
    input_dir = write_tables(tmp_path, **SHOP_TABLES)
    append_file(
        input_dir,
        "scorecard_routes",
        [{"route_id": 9, "super_agent": "revenue", "url": "old"}],
    )
    append_file(
        input_dir, "config_bands", [{"url": url} for url in ("old", "unrouted")] * 200
    )
    configuration = ScoringPlanner.open(spark, input_dir).configuration
    assert not configuration.live("revenue").problems
    with pytest.raises(ValueError, match="more than 100 rows"):
        configuration.trials("revenue")


def test_outlier_run_dates_do_not_prevent_preaggregation(spark, monkeypatch):
    monkeypatch.setattr(stretches, "MOST_RUNS_TO_BROADCAST", 0)
    runs_df = spark.range(0, 500, 1, 1).selectExpr(
        "'shop' AS client_id",
        "make_date(int(if(id < 200, 3000 + id, 2024)), 3, 15) AS as_of",
    )
    facts_df = spark.range(0, 20, 1, 1).selectExpr(
        "'shop' AS client_id",
        "make_date(if(id < 10, 2024, 3000), 3, int(id) + 1) AS order_date",
    )
    encoded_df = encode_measures(facts_df, [*DAILY_KEY, "'all' AS segment"], [])
    aggregated = stretches.aggregate_for_runs(
        encoded_df, runs_df, {"DoD PD": 1}, "segment"
    ).collect()
    assert Counter(row.order_date.year for row in aggregated) == {2024: 1, 3000: 10}


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 5, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        staged_df.collect()
