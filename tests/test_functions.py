"""Tests for cell parsing, date and arithmetic expressions, and the grade scale."""

from fractions import Fraction
from itertools import product
from math import inf

import pyarrow as pa

from shopgrade.functions import cells, grades
from shopgrade.functions.arithmetic import safe_divide, relative_change
from shopgrade.functions.dates import utc_date
from shopgrade.operators.marketing import with_blended_grade
from shopgrade.operators.tabs import CHANGE_BAND_TAB, LEVEL_BAND_TAB
from shopgrade.operators.workbooks import GradeBand, Workbook
from tests.builders import parse_date, instant


def evaluate(spark, expression, **columns):
    df = spark.createDataFrame(pa.table({k: list(v) for k, v in columns.items()}))
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_parses_supported_number_formats(spark):
    expected = {
        "25%": 0.25,
        "12.5%": 0.125,
        "$1,234.50": 1234.5,
        "$,.5": 0.5,
        "1,5": 15,
        " -0.05 ,": -0.05,
        "7.": 7,
        "+.25": 0.25,
        "2E-1": 0.2,
        "-inf": -inf,
        "+InFiNiTy": inf,
        "1e999": inf,
    }
    assert evaluate(spark, cells.number("cell"), cell=expected) == list(
        expected.values()
    )


def test_invalid_numbers_parse_to_null(spark):
    # Intentionally malformed; a plain cast would accept several of these.
    inputs = [
        "-5%",
        ".5%",
        "1,000%",
        "-$5",
        "$1.234",
        "$,",
        "$.5",
        " $5",
        "1d",
        "5F",
        "0x1p3",
    ]
    inputs += ["NaN", "", "A+", "5\n", "\t5", "1_000", "٣", "2024-03-15"]
    assert set(evaluate(spark, cells.number("cell"), cell=inputs)) == {None}
    assert set(evaluate(spark, cells.classify_number_format("cell"), cell=inputs)) == {
        "text"
    }


def test_amounts_round_half_away_from_zero(spark):
    amounts = evaluate(
        spark,
        cells.parse_amount("cell"),
        cell=["1.00005", "-0.00005", "25e-5", "$1,000"],
    )
    assert list(map(str, amounts)) == ["1.0001", "-0.0001", "0.0003", "1000.0000"]


def test_parses_supported_date_formats(spark):
    inputs = ["2024-03-05", " 2024-3-5 ", "2024-03-05 23:59:59"]
    inputs += ["2024/3/05", "3/5/2024", "mAR 5, 2024"]
    assert set(evaluate(spark, cells.date("cell"), cell=inputs)) == {
        parse_date("2024-03-05")
    }


def test_invalid_dates_parse_to_null(spark):
    # Intentionally malformed.
    inputs = [
        "2023-02-29",
        "13/1/2024",
        "0/1/2024",
        "2024-03-05 24:00:00",
        "2024-03-05T10:00:00",
    ]
    inputs += [
        "1677-12-31",
        "1/1/2262",
        "March 5, 2024",
        "Mzr 5, 2024",
        "2024-03",
        "2024-3-5\n",
        "",
    ]
    assert set(evaluate(spark, cells.date("cell"), cell=inputs)) == {None}


def test_timestamps_convert_to_dates_in_utc(spark):
    timestamps = [
        "2024-03-05T23:59:59.999999",
        "2024-03-06T00:00",
        "1969-12-31T23:59:59.5",
    ]
    dates = evaluate(spark, utc_date("time"), time=map(instant, timestamps))
    assert dates == [parse_date(timestamp[:10]) for timestamp in timestamps]


def test_zero_denominators(spark):
    operands = {"a": [0, 5, 46, None], "b": [0, 0, -10, 2]}
    assert evaluate(spark, safe_divide("a", "b"), **operands) == [0, 0, -4.6, 0]
    assert evaluate(spark, relative_change("a", "b"), **operands)[:3] == [1, 1, -5.6]


def test_all_blended_grades_match_exact_arithmetic(spark):
    def compute_exact_grade(level_grade, change_grade):
        grade_points = [
            Fraction(grades.GRADE_POINTS.get(grade, 0))
            for grade in (level_grade, change_grade)
        ]
        blended_points = (4 * grade_points[0] + grade_points[1]) / 5
        eligible_grades = [
            grade
            for grade, points in grades.GRADE_POINTS.items()
            if blended_points >= points
        ]
        return (
            eligible_grades[0] if eligible_grades else "F" if blended_points else "NG"
        )

    letters = [None, "E", *grades.GRADE_POINTS]
    grade_bands = [
        GradeBand(lower_bound, letter)
        for lower_bound, letter in enumerate(letters)
        if letter
    ]
    bands = {(tab, "mer"): grade_bands for tab in (LEVEL_BAND_TAB, CHANGE_BAND_TAB)}
    index_pairs = list(product(range(len(letters)), repeat=2))
    rows = [
        {"metric_no": 0, "currentvalue": level, "change": change}
        for level, change in index_pairs
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    graded_rows = with_blended_grade(
        df, Workbook(formulas={"mer": None}, bands=bands)
    ).collect()
    assert [row.grade for row in graded_rows] == [
        compute_exact_grade(letters[i], letters[j]) for i, j in index_pairs
    ]
