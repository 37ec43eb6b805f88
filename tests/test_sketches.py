"""Tests that approximate reports stay within their error bounds."""

import datetime
from bisect import bisect_left, bisect_right
from decimal import Decimal
from random import Random

from shopgrade.definitions import load_definition
from shopgrade.operators.tabs import typed_bands
from shopgrade.plans.reports import sketches
from shopgrade.sources.outputs import Outputs
from tests.awkward import MAX_AMOUNT
from tests.builders import parse_date, instant, write_tables
from tests.comparison import assert_matches_sql


def write_high_volume_orders(input_dir, num_orders=40_000):
    rng = Random(3)
    rows = [
        {
            "order_id": order_id,
            "customer_id": rng.randrange(num_orders // 2),
            "ordered_at": instant("2024-01-01") + datetime.timedelta(order_id % 120),
            "order_revenue": Decimal(rng.randrange(1, 10**7)) / 10_000,
        }
        for order_id in range(num_orders)
    ]
    max_amount_order = {
        "order_id": -1,
        "client_id": "rich",
        "order_revenue": MAX_AMOUNT,
    }
    return (
        write_tables(input_dir, shop_orders=[*rows, *rows[:500], max_amount_order]),
        rows,
    )


def test_small_purchaser_counts_are_exact(spark, awkward):
    sql = f"""
        SELECT client_id, grain,
               date_trunc(grain, timezone('UTC', ordered_at))::DATE AS period_start,
               count(*) AS orders, count(DISTINCT customer_id) AS purchasers
        FROM (SELECT *, unnest({list(sketches.GRAINS)}) AS grain
              FROM ({load_definition("current_orders_merge")}))
        WHERE customer_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        sketches.approx_distinct_purchasers(spark, awkward).toArrow(), sql, awkward
    )


def test_stored_sketches_estimate_purchasers_for_arbitrary_date_range(
    spark, tmp_path, output
):
    input_dir, orders = write_high_volume_orders(tmp_path)
    sketches.approx_distinct_purchasers(spark, input_dir, output)
    sketches_df = Outputs(spark, output).table("purchaser_sketches").read()
    start_date = parse_date("2024-01-10")
    end_date = parse_date("2024-04-03")
    customer_ids = [
        o["customer_id"]
        for o in orders
        if start_date <= o["ordered_at"].date() <= end_date
    ]
    (estimate,) = sketches.estimate_purchasers_between(
        sketches_df, start_date, end_date
    ).collect()
    assert estimate.orders == len(customer_ids)
    assert abs(estimate.purchasers / len(set(customer_ids)) - 1) < 0.03


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    input_dir, orders = write_high_volume_orders(tmp_path)
    rows = sketches.approx_order_value_quantiles(spark, input_dir).collect()
    assert {row.p50 for row in rows if row.client_id == "rich"} == {MAX_AMOUNT}
    assert len(rows) == 5
    for row in (row for row in rows if row.client_id == "shop"):
        start_month = row.quarter_start.month if row.quarter_start else 1
        months = range(start_month, start_month + (3 if row.quarter_start else 12))
        values = sorted(
            o["order_revenue"] for o in orders if o["ordered_at"].month in months
        )
        assert row.orders == len(values)
        for name, quantile in sketches.ORDER_VALUE_QUANTILES.items():
            assert abs(values.index(row[name]) / len(values) - quantile) < 0.005


def test_proposed_bands_split_history_evenly_and_parse_as_workbook_tab(
    spark, tmp_path, output
):
    growth_pcts = sorted(Random(4).sample(range(-90, 300), 130))
    facts = [
        {
            "client_id": str(change),
            "order_date": date,
            "order_revenue": revenue,
            "num_orders": 1,
        }
        for change in growth_pcts
        for date, revenue in [
            ("2021-05-01", 7),
            ("2023-05-09", 100),
            ("2024-05-31", 100 + change),
        ]
    ]
    input_dir = write_tables(tmp_path, revenue_facts=[*facts, {"order_revenue": 5}])
    proposal_df = sketches.approx_band_calibration(spark, input_dir, output)

    revenue_bands = (
        proposal_df.filter("variable = 'order_revenue'").sort("step").collect()
    )
    assert [
        row.grade for row in revenue_bands
    ] == "D- D D+ C- C C+ B- B B+ A- A A+".split()
    for row in revenue_bands:
        lower_bound = round(row.low_interval * 100)
        assert row.observations == 130
        assert (
            bisect_left(growth_pcts, lower_bound)
            <= 10 * row.step
            <= bisect_right(growth_pcts, lower_bound)
        )

    tab_df = Outputs(spark, output).table("proposed_bands").read()
    bands = typed_bands(
        tab_df.selectExpr("*", "0 AS band_id", "'proposal' AS url")
    ).collect()
    assert {band.problem for band in bands} == {None}
    assert sorted(b.grade for b in bands if b.column_name == "num_orders") == [
        "A+",
        "F",
    ]
