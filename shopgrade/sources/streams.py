"""Stream Parquet files, failing the query if a file is missing a required column.

With an explicit schema, Spark reads a missing column as null, which is a valid value for most
columns. To detect this, each column gets a sentinel default for files that lack it, and reading the
sentinel raises an error. The check runs in the scan tasks, so it also covers files that arrive later.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopgrade.sources.schemas import (
    COLUMNS,
    MONEY,
    SchemaError,
    conform_to_schema,
    get_schema_ddl,
)

_MISSING_STRING_SENTINEL = "'absent 5f0c7b1e9d3a4e68'"
_MISSING_COLUMN_SENTINELS = {
    "string": _MISSING_STRING_SENTINEL,
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    MONEY: "-99999999999973.9973BD",
    "date": "DATE'-200000-01-01'",
    "timestamp": "TIMESTAMP'-200000-01-01 00:00:00Z'",
    COLUMNS["run_requests"]["filters"]: (
        f"array(named_struct('column_name', {_MISSING_STRING_SENTINEL}, 'allowed', array('')))"
    ),
}
_SCHEMA_ERROR_PATTERN = re.compile(
    r"\S+ lacks the required column \w+|Encountered error .*? type mismatch.*"
)


def read_validated_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files from ``<table_name>.parquet`` using the table's declared schema."""
    # A glob pattern matches both a single file and a folder of files.
    path_glob = f"{folder}/{{{table_name}.parquet}}"
    schema = StructType.fromDDL(get_schema_ddl(table_name))
    if spark.read.schema(schema).parquet(path_glob).inputFiles():
        conform_to_schema(spark.read.parquet(path_glob), table_name)

    validation_exprs = []
    for field in schema:
        sentinel = field.metadata["EXISTS_DEFAULT"] = _MISSING_COLUMN_SENTINELS[
            COLUMNS[table_name][field.name]
        ]
        error_expr = f"raise_error(_metadata.file_path || ' lacks the required column {field.name}')"
        validation_exprs.append(
            f"if({field.name} = {sentinel}, {error_expr}, {field.name}) AS {field.name}"
        )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path_glob).selectExpr(*validation_exprs)


def extract_schema_error(exc: Exception) -> SchemaError | None:
    """Return a ``SchemaError`` if a missing or mistyped column caused the stream failure, else None."""
    match = _SCHEMA_ERROR_PATTERN.search(str(exc))
    return SchemaError(match[0]) if match else None
