"""Convert SQL expression strings and Python values to Spark columns."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build a column per keyword for ``select``/``agg``: ``aliased_columns(days="count(*)")``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal via JSON, so its strings never pass through the SQL parser."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as model parameters."""
    return spark.sql("SELECT 1").select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def record(**fields: str) -> str:
    """Build a ``named_struct`` expression from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )
