"""Compare a job's output with a reference SQL query run in DuckDB on the same input."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return conn


def assert_matches_sql(result: pa.Table, sql: str, input_dir: str) -> None:
    """Assert that schema and rows match the query, ignoring order, with a tolerance for doubles."""
    conn = connect(input_dir)
    conn.register("actual", result)
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        dict(row[:2] for row in conn.sql(f"DESCRIBE {name}").fetchall())
        for name in ("actual", "expected")
    )
    assert actual_schema == expected_schema

    sort_cols = ", ".join(
        f'"{c}"'
        for c in sorted(expected_schema, key=lambda c: expected_schema[c] == "DOUBLE")
    )
    actual, expected = (
        conn.sql(f"SELECT {sort_cols} FROM {name} ORDER BY ALL").to_arrow_table()
        for name in ("actual", "expected")
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, dtype in expected_schema.items():
        if dtype == "DOUBLE":
            actual_values, expected_values = (
                t[name].fill_null(-1e300).to_numpy() for t in (actual, expected)
            )
            matches = np.isclose(actual_values, expected_values, rtol=1e-9, atol=1e-9)
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(actual[name], expected[name], strict=True)]
            )
        if not matches.all():
            mismatch = [
                t.slice(matches.argmin(), 1).to_pylist() for t in (actual, expected)
            ]
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {name}: {mismatch[0]} != {mismatch[1]}"
            )
