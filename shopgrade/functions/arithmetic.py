"""Arithmetic conventions shared by all scorecards and reports.

Sums stay exact (decimal or bigint). Only the final division uses doubles, so a grade never
depends on the order in which rows were aggregated.
"""

from collections.abc import Iterable

# Scores within this tolerance are treated as equal, to absorb floating-point error.
TOLERANCE = 1e-9


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 when the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"


def relative_change(current: str, baseline: str) -> str:
    """Compute the change relative to a baseline. Against 0, any value (even 0) gives +100%."""
    delta = f"double(({current}) - ({baseline}))"
    return f"coalesce(try_divide({delta}, double({baseline})), 1D)"


def total(value: str) -> str:
    """Sum an expression, returning 0 when there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def sum_columns(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its sum expression, coalesced to 0."""
    return {column: total(column) for column in columns}


def sums(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its sum expression, which is null if all values are null."""
    return {column: f"sum({column})" for column in columns}


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for published monetary totals."""
    return f"CAST({amount} AS DECIMAL(28, 4))"


def zero_if_negligible(value: str, tolerance: float = TOLERANCE) -> str:
    """Replace values within the tolerance of 0 with exactly 0."""
    return f"if(abs({value}) <= {tolerance!r}D, 0D, {value})"
