"""Date range aggregation using prefix sums.

A range join costs rows x ranges, which is quadratic for a client with a third of the rows and a
third of the runs. A prefix sum table instead stores the daily running totals in one row per
series, so summing a range of any length takes two lookups.

Facts are pre-aggregated per day upstream, in a shuffle that distributes a large client by date.
Row size therefore depends on the number of days in a series, not on the size of the client. The
date-to-entry index is paged, and consecutive empty pages share a single page, so an outlier date
such as a mistyped year does not inflate it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from shopgrade.functions.expressions import aliased_columns, record
from shopgrade.operators.calendar import BOUNDARY_EXPRS, with_windows
from shopgrade.operators.postings import Counters
from shopgrade.operators.workbooks import Workbook

CLIENT_KEY = ("client_id",)

_PAGE_BITS = 10
_PAGE_DAYS = 2**_PAGE_BITS
_INDEX_COLUMNS = "entries, first_day, page_of, entry_of_day"


@dataclass(frozen=True)
class PrefixSumTable:
    """Daily running totals, stored as one row per series.

    A series is keyed by a *subject* (a client, or a slice of one) and optionally a segment or
    channel. Each measure also has a fixed-point ``lifetime_`` total that includes undated rows.
    """

    rows: DataFrame
    subject: Sequence[str]
    counters: Counters

    @classmethod
    def build(
        cls, daily_df: DataFrame, subject: Sequence[str] = CLIENT_KEY, *extra_keys: str
    ) -> Self:
        """Build the table from encoded facts with at most one row per series and ``order_date``."""
        counters = Counters(daily_df)
        series_keys = [*subject, *extra_keys]
        window_spec = (
            f"PARTITION BY {', '.join(series_keys)} ORDER BY order_date NULLS LAST"
        )
        cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        running_totals_df = daily_df.selectExpr(
            *series_keys,
            "order_date IS NULL AS undated",
            "order_date",
            f"datediff(lead(order_date) OVER ({window_spec}), order_date) AS days_to_next",
            *(
                f"sum({name}) {cumulative_window} AS {name}"
                for name in counters.columns
            ),
        )
        entry_expr = (
            f"struct(undated, order_date, days_to_next, {', '.join(counters.columns)})"
        )
        entries_df = running_totals_df.groupBy(*series_keys).agg(
            *aliased_columns(entries=f"sort_array(collect_list({entry_expr}))")
        )
        indexed_df = _with_page_index(entries_df).selectExpr(
            "*",
            *(
                f"{counters.ticks(name, 'element_at(entries, -1).{0}')} AS lifetime_{name}"
                for name in counters.measures
            ),
        )
        return cls(indexed_df, subject, counters)

    def transform(self, func: Callable[..., DataFrame], *args) -> Self:
        """Return a copy with ``func`` applied to its rows, to add columns or filter series."""
        return replace(self, rows=func(self.rows, *args))

    def join(self, runs: DataFrame) -> DataFrame:
        """Join each run to its series on the subject key."""
        # Prefix sum rows are far wider than the optimizer estimates, so they must not be broadcast.
        return self.rows.join(runs.hint("merge"), list(self.subject))

    def days(self) -> DataFrame:
        """Explode each series into one row per ``order_date``."""
        return self.rows.selectExpr("*", "explode(entries.order_date) AS order_date")

    def sum_through(self, measure: str, date_expr: str) -> str:
        """Return SQL for a series' exact sum of a measure up to and including a date."""
        return self.counters.exact(
            measure, f"coalesce({_entry_expr(date_expr)}.{{0}}, 0)"
        )

    def sum_between(self, measure: str, start: str, end: str) -> str:
        """Return SQL for a series' exact sum of a measure over an inclusive date range."""
        return self.counters.exact(
            measure,
            _range_sum_template(_entry_expr(f"date_sub({start}, 1)"), _entry_expr(end)),
        )

    def days_between(self, start: str, end: str) -> str:
        """Return SQL that counts a series' days with data in an inclusive date range."""
        before_idx = _position_expr(f"date_sub({start}, 1)")
        end_idx = _position_expr(end)
        return f"coalesce({end_idx}, -1) - coalesce({before_idx}, -1)"

    def periods(self, runs: DataFrame, workbook: Workbook) -> DataFrame:
        """Return one row per run, window and series, for use with ``ticks``.

        ``has_facts`` is true if the series has data in either range. Other columns are preserved.
        """
        windows_df = with_windows(runs.repartition(*self.subject), workbook.windows)
        return _lookup_boundary_entries(
            self.join(windows_df).select(
                "*", *aliased_columns(**_boundary_position_exprs())
            )
        )

    @staticmethod
    def look_up(windows_df: DataFrame) -> DataFrame:
        """Like ``periods``, for prefix sum rows that already have window bounds."""
        # Generator output is evaluated once; plain columns would be inlined into filters on the sums.
        return _lookup_boundary_entries(
            windows_df.selectExpr(
                "*", f"inline(array({record(**_boundary_position_exprs())}))"
            )
        )

    def ticks(self, side: str, measure: str) -> str:
        """Return SQL for a measure's fixed-point sum over a period's 'current' or 'comparison' range."""
        return self.counters.ticks(
            measure, _range_sum_template(f"before_{side}", f"after_{side}")
        )


def _with_page_index(series_df: DataFrame) -> DataFrame:
    """Add the paged date-to-entry index.

    Only non-empty pages and the page after each are stored. An empty stored page represents the
    whole gap up to the next non-empty one.
    """
    offset = "datediff(entry.order_date, first_day)"
    page = f"shiftright({offset}, {_PAGE_BITS})"
    skipped_pages = f"greatest(shiftright({offset} + entry.days_to_next, {_PAGE_BITS}) - {page} - 2, 0)"
    # Forward-fill each entry up to the next one. The undated entry sorts last and gets no slots.
    slot_count = f"coalesce(entry.days_to_next - {_PAGE_DAYS} * {skipped_pages}, if(entry.undated, 0, 1))"
    non_empty_pages = (
        f"array_compact(array_distinct(transform(entries, entry -> {page})))"
    )
    return series_df.selectExpr(
        "*",
        "entries[0].order_date AS first_day",
        f"array_distinct(flatten(transform({non_empty_pages}, page -> array(page, page + 1)))) AS pages",
    ).selectExpr(
        "* EXCEPT (pages)",
        "flatten(transform(pages, (page, i) ->"
        " array_repeat(i, coalesce(get(pages, i + 1) - page, 1)))) AS page_of",
        f"flatten(transform(entries, (entry, i) -> array_repeat(i, {slot_count}))) AS entry_of_day",
    )


def _boundary_position_exprs() -> dict[str, str]:
    return {
        f"at_{name}": _position_expr(date_expr)
        for name, date_expr in BOUNDARY_EXPRS.items()
    }


def _lookup_boundary_entries(windows_df: DataFrame) -> DataFrame:
    return windows_df.selectExpr(
        f"* EXCEPT ({_INDEX_COLUMNS}, {', '.join(_boundary_position_exprs())})",
        *(f"get(entries, at_{name}) AS {name}" for name in BOUNDARY_EXPRS),
        "NOT ({} <=> {} AND {} <=> {}) AS has_facts".format(
            *_boundary_position_exprs()
        ),
    )


def _position_expr(date_expr: str) -> str:
    """Return SQL for the index of the last entry on or before a date, or null if there is none."""
    offset = f"datediff({date_expr}, first_day)"
    page = f"get(page_of, least(shiftright({offset}, {_PAGE_BITS}), size(page_of) - 1))"
    slot = f"coalesce({page}, -1) * {_PAGE_DAYS} + ({offset} & {_PAGE_DAYS - 1})"
    return f"get(entry_of_day, least({slot}, size(entry_of_day) - 1))"


def _entry_expr(date_expr: str) -> str:
    return f"get(entries, {_position_expr(date_expr)})"


def _range_sum_template(before: str, after: str) -> str:
    return f"(coalesce({after}.{{0}}, 0) - coalesce({before}.{{0}}, 0))"
