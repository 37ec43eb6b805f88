"""Fixed-point encoding of facts as keys and 64-bit counters, used for scorecard aggregation.

Spark sums high-precision decimals as heap objects, several times slower than integers. Each amount
is therefore encoded as two integers, its whole units and its ten-thousandths, which are summed
separately. Sums stay exact up to 9e18 currency units.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegralType

from shopgrade.functions.arithmetic import cast_money, sum_columns
from shopgrade.functions.expressions import aliased_columns
from shopgrade.sources.schemas import MONEY

FIXED_POINT_SCALE = 10_000

_WHOLE, _FRACTION = "whole_", "fraction_"


def encode_measures(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select the key expressions and encode each measure, plus ``fact_rows``, as counters."""
    schema = facts.schema
    counter_exprs = [f"1L AS {_WHOLE}fact_rows"]
    for name in measures:
        data_type = schema[name].dataType
        is_exact = isinstance(data_type, DecimalType | IntegralType)
        value_expr = name if is_exact else f"CAST(nanvl({name}, NULL) AS {MONEY})"
        counter_exprs.append(f"coalesce(bigint({value_expr}), 0) AS {_WHOLE}{name}")
        if not isinstance(data_type, IntegralType):
            scaled_expr = f"bigint({value_expr} * {FIXED_POINT_SCALE})"
            counter_exprs.append(
                f"coalesce({scaled_expr} % {FIXED_POINT_SCALE}, 0) AS {_FRACTION}{name}"
            )
    return facts.selectExpr(*keys, *counter_exprs)


def sum_counters(encoded_df: DataFrame, *keys: str) -> DataFrame:
    """Sum every counter per key. The result uses the same encoding as the input."""
    return encoded_df.groupBy(*keys).agg(
        *aliased_columns(**sum_columns(Counters(encoded_df).columns))
    )


def decode_measures(
    encoded_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select the keys and decode the measures back into counts and monetary amounts."""
    counters = Counters(encoded_df)
    return encoded_df.select(
        *keys, *aliased_columns(**{name: counters.exact(name) for name in measures})
    )


class Counters:
    """The counter columns of an encoded DataFrame, with SQL builders to decode its measures.

    ``template`` is the SQL expression for one counter, with ``{0}`` in place of its column name.
    """

    def __init__(self, encoded_df: DataFrame):
        self.columns = [
            name for name in encoded_df.columns if name.startswith((_WHOLE, _FRACTION))
        ]
        self.measures = [
            c.removeprefix(_WHOLE) for c in self.columns if c.startswith(_WHOLE)
        ]

    def exact(self, measure: str, template: str = "{0}") -> str:
        """Return SQL for a measure's exact value, as a count or a monetary amount."""
        whole, fraction = self._parts(measure, template)
        return (
            cast_money(f"{whole} + {fraction} * {1 / FIXED_POINT_SCALE}BD")
            if fraction
            else whole
        )

    def ticks(self, measure: str, template: str = "{0}") -> str:
        """Return SQL for a measure in ten-thousandths, as an integer-valued double that sums exactly."""
        whole, fraction = self._parts(measure, template)
        return f"({whole} * {FIXED_POINT_SCALE}D + {fraction or 0})"

    def _parts(self, measure: str, template: str) -> list[str | None]:
        names = (_WHOLE + measure, _FRACTION + measure)
        return [
            template.format(name) if name in self.columns else None for name in names
        ]
