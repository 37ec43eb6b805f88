"""Comparison calendar of 23 named windows, each with a current and a comparison date range.

Each bound is an anchor date derived from the as-of date, offset by days and then by months. Month
offsets preserve the day of month, clamped to the month end. All bounds are inclusive.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.expressions import nested_literal, aliased_columns, record

BOUND_COLUMNS = (
    "start_date",
    "end_date",
    "start_date_comparison",
    "end_date_comparison",
)

# A range's sum is the difference between the running totals at its two boundaries.
BOUNDARY_EXPRS = {
    "before_current": "date_sub(start_date, 1)",
    "after_current": "end_date",
    "before_comparison": "date_sub(start_date_comparison, 1)",
    "after_comparison": "end_date_comparison",
}

_ANCHORS = {
    "day": "as_of",
    "last_sunday": "date_sub(as_of, weekday(as_of) + 1)",
    "month": "trunc(as_of, 'month')",
    "last_month": "add_months(trunc(as_of, 'month'), -1)",
    "quarter": "trunc(as_of, 'quarter')",
    "day_in_first_month_of_last_quarter": "add_months(as_of, -3 - (month(as_of) - 1) % 3)",
    "year": "trunc(as_of, 'year')",
}


class DateBound(NamedTuple):
    """The start or end of a date range, relative to the as-of date."""

    anchor: str
    days: int = 0
    months: int = 0


DateRange = tuple[DateBound, DateBound]

_DAY = (DateBound("day"), DateBound("day"))
_LAST_WEEK = (DateBound("last_sunday", days=-6), DateBound("last_sunday"))
_LAST_MONTH = (DateBound("last_month"), DateBound("month", days=-1))
_MONTH_TO_DATE = (DateBound("month"), DateBound("day"))
_QUARTER_TO_DATE = (DateBound("quarter"), DateBound("day"))
_YEAR_TO_DATE = (DateBound("year"), DateBound("day"))
# Covers four days, although the windows that use it are named L3D.
_LAST_DAYS = (DateBound("day", days=-4), DateBound("day", days=-1))
# Cohort ranges end on the first of the month because cohorts are dated by month start.
_NEW_COHORTS = (DateBound("month", months=-1), DateBound("month"))
_YOUNG_COHORTS = (DateBound("month", months=-5), DateBound("month", months=-2))
_MATURE_COHORTS = (DateBound("month", months=-13), DateBound("month", months=-5))


def _with_comparison_range(
    current: DateRange, days: int = 0, months: int = 0
) -> tuple[DateBound, ...]:
    return (
        *current,
        *(DateBound(b.anchor, b.days - days, b.months - months) for b in current),
    )


# Maps each window name, as it appears in workbooks, to its four bounds.
WINDOWS = {
    "DoD PD": _with_comparison_range(_DAY, days=1),
    "DoD PY": _with_comparison_range(_DAY, months=12),
    "DoD P2Y": _with_comparison_range(_DAY, months=24),
    "MTD PM": _with_comparison_range(_MONTH_TO_DATE, months=1),
    "MTD PY": _with_comparison_range(_MONTH_TO_DATE, months=12),
    "MTD P2Y": _with_comparison_range(_MONTH_TO_DATE, months=24),
    "MoM PM": (
        *_LAST_MONTH,
        DateBound("month", months=-2),
        DateBound("last_month", days=-1),
    ),
    "MoM PY": _with_comparison_range(_LAST_MONTH, months=12),
    "MoM P2Y": _with_comparison_range(_LAST_MONTH, months=24),
    "QTD PQ": (
        *_QUARTER_TO_DATE,
        DateBound("quarter", months=-3),
        DateBound("day_in_first_month_of_last_quarter"),
    ),
    "QTD PY": _with_comparison_range(_QUARTER_TO_DATE, months=12),
    "QTD P2Y": _with_comparison_range(_QUARTER_TO_DATE, months=24),
    "YTD PY": _with_comparison_range(_YEAR_TO_DATE, months=12),
    "YTD P2Y": _with_comparison_range(_YEAR_TO_DATE, months=24),
    "WoW PW": _with_comparison_range(_LAST_WEEK, days=7),
    "WoW PY": _with_comparison_range(_LAST_WEEK, months=12),
    "WoW P2Y": _with_comparison_range(_LAST_WEEK, months=24),
    "L3D P3D": (*_LAST_DAYS, DateBound("day", days=-7), DateBound("day", days=-5)),
    "L3D PY": _with_comparison_range(_LAST_DAYS, months=12),
    "recent_trend": _with_comparison_range(_NEW_COHORTS, months=12),
    "6M-to-2M PY": _with_comparison_range(_YOUNG_COHORTS, months=12),
    "6M-to-2M P2Y": _with_comparison_range(_YOUNG_COHORTS, months=24),
    "TTM-min2 PY": _with_comparison_range(_MATURE_COHORTS, months=12),
}

_RULES_TYPE = """array<struct<
    window_no: int, date_field: string, window_weight: double,
    bounds: array<struct<anchor: int, days: int, months: int>>>>"""


def with_windows(
    runs: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Explode each run into one row per window, with bounds derived from its ``as_of`` date.

    ``weights`` selects the windows and sets their ``window_weight``; its order sets ``window_no``.
    The rules are passed as data, so the generated code stays one small loop for any selection.
    """
    weights = dict.fromkeys(WINDOWS, 1.0) if weights is None else weights
    anchor_names = list(_ANCHORS)
    rules = [
        {
            "window_no": window_no,
            "date_field": name,
            "window_weight": weight,
            "bounds": [
                b._replace(anchor=anchor_names.index(b.anchor))._asdict()
                for b in WINDOWS[name]
            ],
        }
        for window_no, (name, weight) in enumerate(weights.items())
    ]
    bound_template = "add_months(date_add(anchors[{0}.anchor], {0}.days), {0}.months)"
    bound_exprs = [
        f"{bound_template.format(f'bounds[{i}]')} AS {name}"
        for i, name in enumerate(BOUND_COLUMNS)
    ]
    anchor_cols = aliased_columns(anchors=f"array({', '.join(_ANCHORS.values())})")
    return (
        runs.select("*", *anchor_cols)
        .select("*", F.inline(nested_literal(rules, _RULES_TYPE)))
        .selectExpr("* EXCEPT (anchors, bounds)", *bound_exprs)
    )


def with_ranges(
    runs: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Like ``with_windows``, but return one row per range with ``is_current``, ``low``, ``high``."""
    current = record(is_current="true", low="start_date", high="end_date")
    comparison = record(
        is_current="false", low="start_date_comparison", high="end_date_comparison"
    )
    return with_windows(runs, weights).selectExpr(
        f"* EXCEPT ({', '.join(BOUND_COLUMNS)})",
        f"inline(array({current}, {comparison}))",
    )
