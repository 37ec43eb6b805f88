"""Tests for incremental jobs: handling of changed inputs, crash recovery and idempotency."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from shopgrade.definitions import load_definition
from shopgrade.plans.feeds.merges import current_orders_merge, revenue_daily_merge
from shopgrade.plans.history import staleness
from shopgrade.plans.history.backfill import month_end_score_backfill
from shopgrade.plans.scoring import ScoringPlanner
from shopgrade.plans.sheets.spend import spend_sheet_upsert
from shopgrade.sources.deliveries import RewrittenFileError
from shopgrade.sources.outputs import Outputs
from tests import examples
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    combine_workbooks,
    parse_date,
    append_file,
    instant,
    overwrite_first_file,
    stopped_before_commit,
    workbook,
    write_tables,
)
from tests.comparison import assert_matches_sql


def make_sales_workbook(weight=1):
    bands = {"order_revenue": {"-inf": "F", 0: "B", 1: "A+"}}
    return workbook(
        "revenue", {"order_revenue": weight}, {"DoD PD": 1}, variable_scoring=bands
    )


def make_sale(date, amount, client="shop"):
    return {"client_id": client, "order_date": date, "order_revenue": amount}


def test_revenue_merge_resumes_with_different_batch_cutoffs(spark, awkward, output):
    with stopped_before_commit("revenue_daily", skip=1):
        revenue_daily_merge(spark, awkward, output, [instant("2023-01-01")])
    cutoffs = [instant("2022-06-01"), instant("2024-03-01")]
    merged_df = revenue_daily_merge(spark, awkward, output, cutoffs)
    assert_matches_sql(
        merged_df.toArrow(), load_definition("revenue_daily_merge"), awkward
    )
    assert set(revenue_daily_merge(spark, awkward, output).inputFiles()) == set(
        merged_df.inputFiles()
    )


def test_late_arriving_revenue_rewrites_only_its_month_partition(
    spark, tmp_path, output
):
    facts = [
        {"order_date": f"2024-0{month}-05", "order_revenue": 10} for month in (1, 2, 3)
    ]
    input_dir = write_tables(tmp_path, revenue_facts=facts)
    files_before = set(revenue_daily_merge(spark, input_dir, output).inputFiles())
    append_file(
        input_dir,
        "revenue_facts",
        [facts[0] | {"order_revenue": -4, "loaded_at": "2024-06-01"}],
    )
    merged_df = revenue_daily_merge(spark, input_dir, output)
    assert [row.order_revenue for row in merged_df.sort("order_date").collect()] == [
        6,
        10,
        10,
    ]
    assert len(files_before & set(merged_df.inputFiles())) == 2


def test_revenue_files_are_merged_exactly_once_regardless_of_load_time(
    spark, tmp_path, output
):
    def make_fact(amount, loaded_at):
        return make_sale("2024-01-05", amount) | {"loaded_at": loaded_at}

    def run_merge():
        merged_df = revenue_daily_merge(spark, input_dir, output)
        return merged_df.select("order_revenue", "source_rows").collect()

    initial_facts = [make_fact(1, "2024-01-06"), make_fact(2, "2999-01-01")]
    input_dir = write_tables(tmp_path / "in put", revenue_facts=initial_facts)
    assert run_merge() == [(3, 2)]
    append_file(
        input_dir,
        "revenue_facts",
        [make_fact(1, "2024-01-06"), make_fact(40, "2023-01-01")],
    )
    with stopped_before_commit("revenue_daily"):
        run_merge()
    append_file(input_dir, "revenue_facts", [make_fact(500, "2024-01-06")])
    assert run_merge() == run_merge() == [(544, 5)]
    overwrite_first_file(input_dir, "revenue_facts", initial_facts[:1])
    with pytest.raises(RewrittenFileError, match="part-000"):
        run_merge()


def test_moved_recopied_and_renamed_revenue_files_are_merged_exactly_once(
    spark, tmp_path, output
):
    def run_merge(input_dir):
        return revenue_daily_merge(spark, str(input_dir), output).first().order_revenue

    facts = [
        make_sale("2024-01-05", 1),
        make_sale("2024-01-05", 2) | {"loaded_at": "2999-01-01"},
    ]
    original_dir = write_tables(tmp_path / "first", revenue_facts=facts)
    with stopped_before_commit("revenue_daily", skip=1):
        run_merge(original_dir)
    moved_dir = Path(shutil.move(original_dir, tmp_path / "deeper" / "moved"))
    assert run_merge(moved_dir) == 3
    overwrite_first_file(moved_dir, "revenue_facts", facts)
    assert run_merge(moved_dir) == 3
    part_file = moved_dir / "revenue_facts.parquet" / "part-000.parquet"
    renamed_file = part_file.rename(part_file.with_stem("renamed"))
    assert run_merge(moved_dir) == 3
    shutil.copy(renamed_file, part_file.with_stem("truly repeated"))
    assert run_merge(moved_dir) == run_merge(moved_dir) == 6


def test_revenue_merge_fails_when_existing_totals_have_no_file_manifest(
    spark, awkward, output
):
    Outputs(spark, output).publish("revenue_daily", spark.range(1))
    with pytest.raises(FileNotFoundError, match="revenue_daily_files is missing"):
        revenue_daily_merge(spark, awkward, output)


def test_order_versions_merge_regardless_of_arrival_order(spark, tmp_path, output):
    versions = generate_edge_case_tables()["shop_orders"]
    input_dir = write_tables(tmp_path, shop_orders=versions[::2])
    with stopped_before_commit("orders", skip=2):
        current_orders_merge(spark, input_dir, output)
    append_file(input_dir, "shop_orders", versions[1::2])
    merged_df = current_orders_merge(spark, input_dir, output)
    assert_matches_sql(
        merged_df.toArrow(), load_definition("current_orders_merge"), input_dir
    )
    assert set(current_orders_merge(spark, input_dir, output).inputFiles()) == set(
        merged_df.inputFiles()
    )


def test_smaller_and_equal_sized_order_batches_are_merged(spark, tmp_path, output):
    def make_cancellation(order_id):
        return {
            "order_id": order_id,
            "order_status": "cancelled",
            "updated_at": "2024-01-01",
        }

    def merge_and_get_order_ids(input_dir):
        return sorted(
            row.order_id
            for row in current_orders_merge(spark, input_dir, output).collect()
        )

    first_dir = write_tables(
        tmp_path / "a", shop_orders=[{"order_id": i} for i in (1, 2, 3)]
    )
    second_dir = write_tables(
        tmp_path / "b", shop_orders=[make_cancellation(1), {"order_id": 4}]
    )
    assert (
        merge_and_get_order_ids(first_dir),
        merge_and_get_order_ids(second_dir),
    ) == ([1, 2, 3], [2, 3, 4])
    overwrite_first_file(
        second_dir, "shop_orders", [make_cancellation(2), {"order_id": 1}]
    )
    assert (
        merge_and_get_order_ids(second_dir)
        == merge_and_get_order_ids(first_dir)
        == [3, 4]
    )


def test_spend_sheet_upsert_is_idempotent(spark, awkward, output):
    first_df, rerun_df = (spend_sheet_upsert(spark, awkward, output) for _ in range(2))
    assert set(rerun_df.inputFiles()) == set(first_df.inputFiles())
    assert_matches_sql(
        rerun_df.toArrow(), load_definition("spend_sheet_upsert"), awkward
    )
    rejected_df = Outputs(spark, output).table("rejected_sheet_rows").read()
    reasons = {row.reason for row in rejected_df.collect()}
    assert reasons == {
        "no_client",
        "no_channel",
        "bad_date",
        "bad_amount",
        "amount_too_large",
    }


def test_feed_and_sheet_commit_atomically_and_rewrite_only_changed_partitions(
    spark, tmp_path, output
):
    def make_spend(date, amount):
        return {
            "order_date": date,
            "marketing_channel": "radio",
            "marketing_spend": str(amount),
        }

    def read_published_spend():
        df = Outputs(spark, output).table("channel_daily").read().sort("order_date")
        return df.select("marketing_spend", "origin").collect()

    feed_rows = [make_spend("2024-01-05", 1), make_spend("2024-04-05", 2)]
    sheet_rows = [make_spend("1/5/2024", 10), make_spend("7/5/2024", 30)]
    input_dir = write_tables(tmp_path, channel_spend=feed_rows, spend_sheet=sheet_rows)
    files_before = set(spend_sheet_upsert(spark, input_dir, output).inputFiles())
    append_file(input_dir, "channel_spend", [make_spend("2024-04-05", 3)])
    overwrite_first_file(input_dir, "spend_sheet", sheet_rows[:1])
    for table_name in ("rejected_sheet_rows", "channel_daily"):
        with stopped_before_commit(table_name):
            spend_sheet_upsert(spark, input_dir, output)
        assert read_published_spend() == [
            (10, "replaced"),
            (2, "feed"),
            (30, "inserted"),
        ]
    (unchanged_file,) = files_before & set(
        spend_sheet_upsert(spark, input_dir, output).inputFiles()
    )
    assert (
        read_published_spend() == [(10, "replaced"), (5, "feed")]
        and "2024-01-01" in unchanged_file
    )
    assert len(list(Path(output).glob("channel_daily/commits/*.json"))) == 2


def test_backfill_resumes_and_reruns_single_months(spark, tmp_path, output):
    facts = [make_sale("2024-01-31", 10), make_sale("2024-02-29", 10)]
    input_dir = write_tables(tmp_path, revenue_facts=facts, **examples.CONFIG_TABLES)
    with stopped_before_commit("score_history", skip=1):
        month_end_score_backfill(spark, input_dir, output, months_per_step=1)
    (january_file,) = Outputs(spark, output).table("score_history").read().inputFiles()
    resumed_df = month_end_score_backfill(spark, input_dir, output)
    assert resumed_df.count() == 2

    history_df = month_end_score_backfill(
        spark, input_dir, output, rerun=[parse_date("2024-02-29")]
    )
    assert_matches_sql(
        history_df.toArrow(), load_definition("month_end_score_backfill"), input_dir
    )
    assert set(history_df.inputFiles()) & set(resumed_df.inputFiles()) == {january_file}


def test_backfill_picks_up_client_fact_and_workbook_changes(spark, tmp_path, output):
    def run_backfill():
        df = month_end_score_backfill(spark, input_dir, output)
        return {(r.client_id, r.as_of.month): r.score for r in df.collect()}, {
            *df.inputFiles()
        }

    facts = [make_sale("2024-01-31", 10), make_sale("2024-06-30", 1, "quiet")]
    misdated_sale = make_sale("2024-02-29", 1, "typo")
    input_dir = write_tables(
        tmp_path, revenue_facts=[*facts, misdated_sale], **make_sales_workbook()
    )
    scores, initial_files = run_backfill()
    assert scores == {("shop", 1): 100, ("typo", 2): 100, ("quiet", 6): 100}

    append_file(
        input_dir,
        "revenue_facts",
        [make_sale("2024-01-30", 20), make_sale("2024-01-31", 5, "new")],
    )
    overwrite_first_file(
        input_dir, "revenue_facts", [*facts, make_sale("2024-03-31", 1, "typo")]
    )
    scores, files = run_backfill()
    assert scores == {
        ("shop", 1): 50,
        ("new", 1): 100,
        ("typo", 3): 100,
        ("quiet", 6): 100,
    }
    assert len(files & initial_files) == 1 and run_backfill() == (scores, files)

    overwrite_first_file(
        input_dir, "config_weights", make_sales_workbook(weight=2)["config_weights"]
    )
    assert run_backfill()[0] == {run: 2 * score for run, score in scores.items()}


def test_backfill_rescores_only_months_affected_by_new_rows(spark, tmp_path, output):
    def append_and_get_rescored_months(*new_rows):
        files_before = set(
            Outputs(spark, output).table("score_history").read().inputFiles()
        )
        append_file(input_dir, "revenue_facts", new_rows)
        history_df = month_end_score_backfill(spark, input_dir, output)
        assert_matches_sql(
            history_df.toArrow(), load_definition("month_end_score_backfill"), input_dir
        )
        return {
            parse_date(Path(f).parent.name[-10:]).month
            for f in {*history_df.inputFiles()} - files_before
        }

    new_segment, returning_segment = (
        {"customer_type": c, "target_type": "One-Off"} for c in ("New", "Returning")
    )
    config_tables = workbook(
        "revenue",
        {"order_revenue": 1},
        {"MTD PM": 1},
        {"New One-Off": 0.5, "Returning One-Off": 0.5},
        variable_scoring={"order_revenue": {"-inf": "F", 0: "B", 1: "A+"}},
    )
    facts = [make_sale(f"2024-0{month}-05", 10) | new_segment for month in (1, 2, 3, 4)]
    input_dir = write_tables(tmp_path, revenue_facts=facts, **config_tables)
    month_end_score_backfill(spark, input_dir, output)
    assert append_and_get_rescored_months(
        make_sale("2024-04-20", 30) | new_segment
    ) == {4}
    assert append_and_get_rescored_months(
        make_sale("2024-01-20", 30) | new_segment
    ) == {1, 2}
    assert append_and_get_rescored_months(
        make_sale("2024-04-21", 1) | returning_segment
    ) == {1, 2, 3, 4}


def test_out_of_window_facts_change_fingerprint_only_through_fitted_weights(
    spark, tmp_path
):
    def compute_run_fingerprints():
        planner = ScoringPlanner.open(spark, input_dir)
        monthly_fingerprints = staleness.compute_monthly_fingerprints(planner)
        runs_df = staleness.with_fingerprint(
            planner, planner.requested, monthly_fingerprints
        )
        return set(runs_df.drop("as_of").collect())

    clients = (
        "first refund",
        "cancelled refund",
        "more refunds",
        "subscriber",
        "visited",
    )
    requests = [
        examples.make_request(s, client_id=c)
        for s in ("revenue", "marketing")
        for c in clients
    ]
    refunds = [
        make_sale(examples.TODAY, 1, client) | {"order_refund": "0.5"}
        for client in clients[1:3]
    ]
    config_tables = combine_workbooks(
        workbook("revenue", {"order_refund": 1}, {"DoD PD": 1}),
        workbook("marketing", {"cts": 1, "cvr": 1}, {"DoD PD": 1}),
    )
    input_dir = write_tables(
        tmp_path, run_requests=requests, revenue_facts=refunds, **config_tables
    )
    fingerprints_before = compute_run_fingerprints()
    undated_refunds = zip(clients, ("0.5", "-0.5", "7"), strict=False)
    append_file(
        input_dir,
        "revenue_facts",
        [{"client_id": c, "order_refund": r} for c, r in undated_refunds],
    )
    subscriber_fact = {"order_date": "2010-01-01", "new_customers_subscribers": 1}
    append_file(
        input_dir, "marketing_facts", [subscriber_fact | {"client_id": "subscriber"}]
    )
    visits = [("visited", examples.TODAY), ("more refunds", "2010-01-01")]
    append_file(
        input_dir,
        "traffic_daily",
        [make_sale(date, 0, client) for client, date in visits],
    )
    assert {run[:2] for run in compute_run_fingerprints() - fingerprints_before} == {
        ("revenue", "first refund"),
        ("revenue", "cancelled refund"),
        ("marketing", "subscriber"),
        ("marketing", "visited"),
    }


def test_reading_unpublished_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Outputs(spark, output).table("scores").read()
