"""Tests that a refresh reads and moves only the rows it needs."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shopgrade.operators import merging
from shopgrade.plans.scoring import ScoringPlanner
from shopgrade.sources.outputs import Outputs
from tests import examples
from tests.builders import write_tables


@pytest.fixture
def detail_plan(monkeypatch, capsys):
    """Provide a callable that returns the query plan of the latest scorecard detail write."""
    plans, original_write = [], DataFrame.write.fget

    def write_with_plan_capture(df):
        if "math_eval" in df.columns:
            df.explain()
            plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_with_plan_capture))
    return lambda: plans[-1]


@pytest.mark.parametrize("most_to_broadcast", [0, 1_000])
def test_repeated_group_replacements_keep_file_count_bounded(
    spark, output, monkeypatch, most_to_broadcast
):
    monkeypatch.setattr(merging, "MOST_GROUPS_TO_BROADCAST", most_to_broadcast)
    table = Outputs(spark, output).table("groups", "key < 100")
    expected = {}
    for version, key in enumerate([0, 1, 2, 3, 4, 5, 1]):
        updates_df = spark.range(0, 3, 1, 1).selectExpr(
            f"{key} AS key", f"id + {version} AS value"
        )
        merging.replace_large_groups(
            table, updates_df.select("key").distinct(), updates_df
        )
        expected[key] = [(key, version + n) for n in range(3)]
        assert sorted(table.read().collect()) == sum(expected.values(), [])
        assert len(table.read().inputFiles()) <= 3


def test_marketing_days_between_window_boundaries_share_a_prefix_sum_entry(
    spark, tmp_path
):
    days = [{"order_date": f"2015-03-{day}"} for day in range(10, 30)]
    tables = {
        "marketing_facts": [day | {"marketing_spend": 1} for day in days],
        "run_requests": [examples.make_request("marketing")],
    }
    planner = ScoringPlanner.open(
        spark, write_tables(tmp_path, **examples.SHOP_TABLES | tables)
    )
    prefix_sums = planner.history(
        "marketing", planner.runs("marketing"), planner.workbook("marketing")
    )
    spend_expr = prefix_sums.sum_through("marketing_spend", "DATE'2015-03-31'")
    assert prefix_sums.rows.selectExpr("size(entries)", spend_expr).collect() == [
        (1, 20)
    ]
