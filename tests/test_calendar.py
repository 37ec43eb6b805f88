"""Tests for period-over-period comparison windows and date range boundaries."""

from shopgrade.definitions import load_definition
from shopgrade.operators.calendar import (
    BOUND_COLUMNS,
    WINDOWS,
    with_ranges,
    with_windows,
)
from shopgrade.operators.stretches import snap_to_boundaries, build_range_boundaries
from tests.comparison import assert_matches_sql

# As of Saturday, 31 March 2001: month ends are clamped, so February 2000 excludes its leap day.
EXPECTED_PERIODS = """
DoD PD       2001-03-31 2001-03-31 2001-03-30 2001-03-30
DoD PY       2001-03-31 2001-03-31 2000-03-31 2000-03-31
DoD P2Y      2001-03-31 2001-03-31 1999-03-31 1999-03-31
MTD PM       2001-03-01 2001-03-31 2001-02-01 2001-02-28
MTD PY       2001-03-01 2001-03-31 2000-03-01 2000-03-31
MTD P2Y      2001-03-01 2001-03-31 1999-03-01 1999-03-31
MoM PM       2001-02-01 2001-02-28 2001-01-01 2001-01-31
MoM PY       2001-02-01 2001-02-28 2000-02-01 2000-02-28
MoM P2Y      2001-02-01 2001-02-28 1999-02-01 1999-02-28
QTD PQ       2001-01-01 2001-03-31 2000-10-01 2000-10-31
QTD PY       2001-01-01 2001-03-31 2000-01-01 2000-03-31
QTD P2Y      2001-01-01 2001-03-31 1999-01-01 1999-03-31
YTD PY       2001-01-01 2001-03-31 2000-01-01 2000-03-31
YTD P2Y      2001-01-01 2001-03-31 1999-01-01 1999-03-31
WoW PW       2001-03-19 2001-03-25 2001-03-12 2001-03-18
WoW PY       2001-03-19 2001-03-25 2000-03-19 2000-03-25
WoW P2Y      2001-03-19 2001-03-25 1999-03-19 1999-03-25
L3D P3D      2001-03-27 2001-03-30 2001-03-24 2001-03-26
L3D PY       2001-03-27 2001-03-30 2000-03-27 2000-03-30
recent_trend 2001-02-01 2001-03-01 2000-02-01 2000-03-01
6M-to-2M PY  2000-10-01 2001-01-01 1999-10-01 2000-01-01
6M-to-2M P2Y 2000-10-01 2001-01-01 1998-10-01 1999-01-01
TTM-min2 PY  2000-02-01 2000-10-01 1999-02-01 1999-10-01
"""


def make_date_range_df(spark, start_date, num_days, column_name):
    return spark.range(num_days).selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS {column_name}"
    )


def test_windows_for_single_date_match_expected_periods(spark):
    windows = with_windows(
        make_date_range_df(spark, "2001-03-31", 1, "as_of")
    ).collect()
    lines = [
        f"{row.date_field:12} " + " ".join(str(row[b]) for b in BOUND_COLUMNS)
        for row in windows
    ]
    assert lines == EXPECTED_PERIODS.strip().splitlines()


def test_windows_match_reference_sql_over_full_leap_cycle(spark, tmp_path):
    windows_df = with_windows(make_date_range_df(spark, "1999-01-01", 1461, "as_of"))
    dates_sql = "SELECT DATE '1999-01-01' + range::INT AS as_of FROM range(1461)"
    sql = f"WITH dates AS ({dates_sql}) SELECT * FROM ({load_definition('calendar_windows')})"
    assert_matches_sql(
        windows_df.select("as_of", "date_field", *BOUND_COLUMNS).toArrow(),
        sql,
        tmp_path,
    )


def test_snap_to_boundaries_preserves_range_membership(spark):
    runs_df = make_date_range_df(spark, "2024-02-29", 2, "as_of")
    facts_df = make_date_range_df(spark, "2020-01-01", 1800, "order_date").selectExpr(
        "*", "order_date AS was"
    )
    boundaries_df = build_range_boundaries(runs_df, dict.fromkeys(WINDOWS, 1))
    snapped_rows = snap_to_boundaries(
        facts_df.withColumn("edges", boundaries_df.scalar())
    ).collect()
    ranges = with_ranges(runs_df).select("low", "high").collect()

    def get_range_membership(date):
        return [date is not None and low <= date <= high for low, high in ranges]

    assert all(
        get_range_membership(row.order_date) == get_range_membership(row.was)
        for row in snapped_rows
    )
    assert len({row.order_date for row in snapped_rows}) < len(snapped_rows) / 10


def test_snap_to_boundaries_is_noop_when_runs_span_decades(spark):
    boundaries_df = build_range_boundaries(
        make_date_range_df(spark, "2000-01-01", 4000, "as_of"), {}
    )
    facts_df = make_date_range_df(spark, "2024-01-01", 60, "order_date")
    assert (
        snap_to_boundaries(
            facts_df.withColumn("edges", boundaries_df.scalar())
        ).collect()
        == facts_df.collect()
    )
