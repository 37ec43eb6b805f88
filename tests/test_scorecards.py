"""Tests of scorecards and published batch outputs against hand-calculated results."""

import json
import logging
from pathlib import Path

import pyarrow as pa
import pytest
from pytest import approx

from shopgrade.cli import main
from shopgrade.plans.scorecards.batch import revenue_scorecard, scorecard_batch
from shopgrade.plans.sheets.requests import request_routing
from shopgrade.sources.outputs import Outputs
from tests import examples
from tests.builders import (
    combine_workbooks,
    append_file,
    stopped_before_commit,
    table,
    workbook,
    write_tables,
)
from tests.examples import SHOP_TABLES, TODAY, make_request

VALUE_COLUMNS = "currentvalue comparison_value change"


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.fixture(scope="module")
def published(spark, shop, tmp_path_factory):
    """Return the batch's output tables after an interrupted run and a successful rerun."""
    output_dir = str(tmp_path_factory.mktemp("published"))
    with stopped_before_commit("marketing_detail"):
        scorecard_batch(spark, shop, output_dir)
    assert not Outputs(spark, output_dir).table("scores").exists
    assert main(["run", "--input", shop, "--output", output_dir]) == 0
    return Outputs(spark, output_dir)


def assert_rows(df, columns, expected):
    actual = sorted(tuple(row) for row in df.select(*columns.split()).collect())
    assert actual == [approx(row) for row in sorted(expected)]


def test_revenue_detail(published):
    """Refund and segment weights are redistributed, a segment drops out, and one change has no band."""
    assert_rows(
        published.table("revenue_detail").read(),
        f"variable partition {VALUE_COLUMNS} grade weight math_eval",
        [
            ("order_revenue", "New One-Off", 120, 100, 0.2, "A", 0.3125, 29.6875),
            ("order_revenue", "Returning One-Off", 50, 0, 1, "A+", 0.15625, 15.625),
            ("order_revenue", "all", 180, 180, 0, "B", 0.625, 53.125),
            ("aov", "New One-Off", 60, 50, 0.2, "A", 0.1875, 17.8125),
            ("aov", "Returning One-Off", 50, 0, 1, "A+", 0.09375, 9.375),
            ("aov", "all", 45, 60, -0.25, None, 0.375, None),
        ],
    )


def test_marketing_detail(published):
    """Email (low spend share), display (zero spend) and the weekly window (no data) are excluded."""
    assert_rows(
        published.table("marketing_detail").read(),
        f"variable {VALUE_COLUMNS} change_grade absolute_grade grade weight math_eval",
        [
            ("mer", 4, 3, 1 / 3, "A+", "A", "A", 0.25, 24),
            ("cpa", 25, 20, 0.25, "D", "C", "C-", 0.25, 18.25),
            ("cpm", 0.1, 0.05, 1, "F", None, "F", 0.125, 1.25),
            ("spend_mix_search", 0.9, 0.75, 0.2, "NG", "NG", "NG", 0, 0),
            ("spend_mix_social", 0.07, 0, 1, "NG", "NG", "NG", 0, 0),
        ],
    )


def test_cohort_detail(published):
    """The window excludes one input row by activity month and another by cohort."""
    assert_rows(
        published.table("cohort_detail").read(),
        f"variable {VALUE_COLUMNS} grade math_eval",
        [
            ("cohort_size", 10, 8, 0.25, "A-", 9),
            ("cohort_ltv", 46, -10, -5.6, "E", None),
            ("cohort_initial_revenue", 440, 320, 0.375, None, None),
            ("cohort_supplemental_revenue", 120, 0, 1, None, None),
            ("cohort_total_supplemental_orders", 3, 0, 1, None, None),
            ("cohort_total_marketing_spend", 100, 400, -0.75, None, None),
            ("cohort_ltr", 56, 40, 0.4, None, None),
            ("cohort_subscribers", 4, 0, 1, None, None),
            ("cohort_one_off", 6, 8, -0.25, None, None),
            ("cohort_total_AOV", 560 / 13, 40, 1 / 13, None, None),
            ("cohort_supp_AOV", 40, 0, 1, None, None),
            ("cohort_repur_rate", 0.3, 0, 1, None, None),
        ],
    )


def test_duplicate_requests_are_scored_once(published):
    assert_rows(
        published.table("scores").read(),
        "tree_name score detail_rows windows",
        [
            ("revenue", examples.REVENUE_SCORE, 6, 1),
            ("marketing", examples.MARKETING_SCORE, 5, 2),
            ("cohort", examples.COHORT_SCORE, 12, 1),
        ],
    )


def test_batch_publishes_calendars_matrices_and_rejections(published):
    assert published.table("calendars").read().count() == 4
    assert_rows(
        published.table("rejected_requests").read(),
        "request_id status",
        [(5, "no_route")],
    )
    matrix = dict(
        published.table("cohort_matrices").read().select("metric", "cohorts").collect()
    )
    assert len(matrix) == 7
    assert matrix["Cohort LTV"] == {
        "2023-02-01": -10,
        "2024-01-01": 0,
        "2024-02-01": 55,
    }


def test_exports_published_table_as_csv(published, output):
    assert (
        main(
            [
                "export",
                "cohort_matrices",
                "--input",
                published.folder,
                "--output",
                output,
            ]
        )
        == 0
    )
    lines = next(Path(output).glob("*.csv")).read_text().splitlines()
    assert lines[0] == "client_id,row_no,metric,cohorts"
    assert lines[1].startswith('shop,1,Cohort size,"{""2023-02-01"":8.0,')


def test_failed_run_returns_nonzero_exit_code(spark, tmp_path, output):
    assert main(["run", "--input", str(tmp_path / "nowhere"), "--output", output]) == 1


def test_any_numeric_fact_column_can_be_a_metric(spark, tmp_path, caplog):
    facts = table("revenue_facts", SHOP_TABLES["revenue_facts"][:2] * 2)
    gift_wrap = pa.array([3.5, 2.0, float("nan"), None])
    append_file(tmp_path, "revenue_facts", facts.append_column("gift_wrap", gift_wrap))
    append_file(tmp_path, "run_requests", [make_request("revenue")])
    for name, rows in workbook("revenue", {"gift_wrap": 1}, {"DoD PD": 1}).items():
        append_file(tmp_path, name, rows)

    with caplog.at_level(logging.WARNING):
        detail_df = revenue_scorecard(spark, str(tmp_path))
    expected = [("all", 3.5, 2, 0.75, 1), ("New One-Off", 3.5, 2, 0.75, 0)]
    assert_rows(detail_df, f"partition {VALUE_COLUMNS} weight", expected)
    assert "segments without a weight" in caplog.text


def test_rejects_requests_for_invalid_live_workbook(spark, tmp_path):
    config_tables = combine_workbooks(
        workbook("revenue", {"order_revenu": 1}, {"DoD PD": 1}),
        workbook("marketing", {"mer": "-5%"}, {"DoD PD": 1}),
        workbook(
            "cohort", {}, {}, variable_scoring={"revenue": {"0": "A", "-0.0": "B"}}
        ),
    )
    input_dir = write_tables(tmp_path, **SHOP_TABLES | config_tables)
    statuses = {
        (row.tree_name, row.status)
        for row in request_routing(spark, input_dir).collect()
    }
    assert statuses == {
        ("revenue", "bad_config"),
        ("marketing", "bad_config"),
        ("cohort", "bad_config"),
        ("inventory", "no_route"),
    }
    assert scorecard_batch(spark, input_dir).isEmpty()
