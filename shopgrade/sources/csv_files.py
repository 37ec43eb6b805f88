"""CSV readers that resolve columns by header name and preserve cell values exactly.

Records may end with LF, CRLF or CR. An export must use its header's line ending throughout. A
manually maintained sheet may mix LF and CRLF, which happens when rows are added in another editor.
"""

import csv
import io
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.files import escape_glob_paths, with_source
from shopgrade.sources.schemas import SchemaError

CORRUPT_RECORD_COLUMN = "unreadable_record"
READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
}

# Columns added by readers and published tables.
_RESERVED_COLUMNS = (CORRUPT_RECORD_COLUMN, "source_file", "part")
_MAX_HEADER_LINES = 1_000

_NULL_SENTINEL = uuid4().hex
# With this null sentinel, only unquoted empty cells are read as null.
_RECORD_OPTIONS = {"escape": '"', "nullValue": _NULL_SENTINEL} | READ_OPTIONS
_FILE_OPTIONS = {"header": True, "multiLine": True} | _RECORD_OPTIONS
_QUOTED_CELL_PATTERN = '(?<![^,])"(?:[^"]++|"")*+"'


class CsvLayout(NamedTuple):
    """The header and line ending of a CSV file."""

    header: tuple[str, ...]
    line_end: str = "\n"


# File paths grouped by layout.
PathsByLayout = Mapping[CsvLayout, list[str]]


def detect_csv_layouts(spark: SparkSession, paths: Sequence[str]) -> PathsByLayout:
    """Group files by layout, reading their first lines on executors. Empty files are skipped."""
    lines_df = _read_lines(spark, paths).filter("_metadata.file_block_start = 0")
    first_line_expr = (
        r"regexp_extract(min_by(value, line) || '\n', '^[^\r]*(\r\n?)?', 0)"
    )
    grouped_df = (
        with_source(
            lines_df.selectExpr("value", "monotonically_increasing_id() AS line")
        )
        .groupBy("source_file")
        # Including collect_set makes Spark aggregate the lines without sorting them first.
        .agg(*aliased_columns(start=first_line_expr, file="collect_set(source_file)"))
        .groupBy("start")
        .agg(*aliased_columns(files="flatten(collect_list(file))"))
    )
    layouts: dict[CsvLayout, list[str]] = {}
    for first_line, files in grouped_df.collect():
        has_unclosed_quote = first_line.count('"') % 2
        for file in files:
            layout = _parse_layout(
                _read_file_head(spark, file) if has_unclosed_quote else first_line
            )
            layouts.setdefault(layout, []).append(file)
    return layouts


def detect_download_layouts(spark: SparkSession, paths: Sequence[str]) -> PathsByLayout:
    """Like ``detect_csv_layouts``, but raise ``SchemaError`` on an empty file (failed download)."""
    layouts = detect_csv_layouts(spark, paths)
    if sum(map(len, layouts.values())) < len(paths):
        raise SchemaError(
            f"{min(set(paths).difference(*layouts.values()))} has no header"
        )
    return layouts


def require_columns(layouts: PathsByLayout, required: Collection[str]) -> None:
    """Raise ``SchemaError`` naming an affected file if any layout lacks a required column."""
    for layout, files in layouts.items():
        if missing := [name for name in required if name not in layout.header]:
            raise SchemaError(
                f"{min(files)} lacks required columns: {', '.join(missing)}"
            )


def read_csv(
    spark: SparkSession, layouts: PathsByLayout, schema: StructType
) -> DataFrame:
    """Read and union all files, treating columns outside the declared schema as strings.

    Spark matches CSV columns by position, so each layout is read separately. Setting ``lineSep``
    stops the reader from normalizing line breaks inside cells.
    """
    dfs = [spark.read.csv([], build_read_schema(schema.names, schema))]
    for (header, line_end), files in layouts.items():
        read_schema = build_read_schema(column_names(header, schema.names), schema)
        dfs.append(
            spark.read.load(
                escape_glob_paths(files),
                "csv",
                read_schema,
                lineSep=line_end,
                **_FILE_OPTIONS,
            )
        )
    return union_by_name(map(with_source, dfs))


def read_cells(
    spark: SparkSession, layouts: PathsByLayout, columns: Sequence[str]
) -> DataFrame:
    """Read the given sheet columns as raw strings, with ``source_file`` and a ``line`` sort key.

    Missing columns and cells become empty strings, and blank lines are skipped. A row with more
    cells than the header, or with an unclosed quote, has its raw text in ``unreadable_record``.
    """
    comma_count = f"regexp_count({_strip_quoted_cells_expr('record')}, ',')"
    has_unclosed_quote = _has_unclosed_quote_expr("record")

    def read_layout_files(layout: CsvLayout, files: Sequence[str]) -> DataFrame:
        header = column_names(layout.header, columns)
        schema_ddl = ", ".join(f"cell_{i} string" for i in range(len(header)))
        cell_exprs = {
            name: f"coalesce(cells.cell_{i}, '')" for i, name in enumerate(header)
        }
        cells = F.from_csv("record", schema_ddl, _RECORD_OPTIONS | {"lineSep": "\n"})
        parsed_df = _read_raw_records(spark, files, layout.line_end).withColumn(
            "cells", cells
        )
        return parsed_df.selectExpr(
            *(f"{cell_exprs.get(name, "''")} AS `{name}`" for name in columns),
            f"if({comma_count} >= {len(header)} OR {has_unclosed_quote}, record, NULL) AS {CORRUPT_RECORD_COLUMN}",
            "source_file",
            "monotonically_increasing_id() AS line",
        )

    return union_by_name(
        read_layout_files(*group)
        for group in (layouts or {CsvLayout(tuple(columns)): []}).items()
    )


def check_not_truncated(df: DataFrame) -> None:
    """Raise ``SchemaError`` if a file of ``read_cells`` ends inside a quoted cell.

    It was cut off there, or a stray quote has swallowed its other rows. Either way rows are lost.
    """
    if (
        row := df.filter(_has_unclosed_quote_expr(CORRUPT_RECORD_COLUMN))
        .select("source_file")
        .first()
    ):
        raise SchemaError(f"{row.source_file} ends inside a quoted cell")


def column_names(header: Sequence[str], declared_columns: Collection[str]) -> list[str]:
    """Return unique column names, adding a position suffix to blank, duplicate or reserved ones."""
    names = []
    used_names = {name.lower() for name in (*declared_columns, *_RESERVED_COLUMNS)}
    for position, name in enumerate(header, start=1):
        if name not in declared_columns or name in names:
            while not name.strip() or name.lower() in used_names:
                name = f"{name.strip() or 'column'}_{position}"
            used_names.add(name.lower())
        names.append(name)
    return names


def build_read_schema(
    columns: Collection[str], declared_schema: StructType
) -> StructType:
    """Build a schema of the columns plus the corrupt record column. Types default to string."""
    declared_types = {field.name: field.dataType for field in declared_schema}
    schema = StructType()
    for name in [*columns, CORRUPT_RECORD_COLUMN]:
        schema.add(name, declared_types.get(name, StringType()))
    return schema


def _strip_quoted_cells_expr(record_column: str) -> str:
    return f"regexp_replace({record_column}, '{_QUOTED_CELL_PATTERN}', '')"


def _has_unclosed_quote_expr(record_column: str) -> str:
    return f"""{_strip_quoted_cells_expr(record_column)} RLIKE '(?<![^,])"'"""


def _read_raw_records(
    spark: SparkSession, files: Sequence[str], line_end: str
) -> DataFrame:
    """Read the raw text of each ``record`` after the header, without its line ending.

    Spark's CSV reader finds record boundaries and returns the raw text of malformed records, so
    this deliberately uses a schema that no record matches.
    """
    force_corrupt_options = {
        "dateFormat": f"'{_NULL_SENTINEL}'",
        "enableDateTimeParsingFallback": False,
    }
    options = (
        _FILE_OPTIONS
        | force_corrupt_options
        | {"lineSep": "\r" if line_end == "\r" else "\n"}
    )
    corrupt_df = spark.read.load(
        escape_glob_paths(files),
        "csv",
        f"day date, {CORRUPT_RECORD_COLUMN} string",
        **options,
    )
    records_df = corrupt_df.selectExpr(
        f"coalesce({CORRUPT_RECORD_COLUMN}, string(day)) AS record"
    )
    return with_source(records_df).filter("record != ''")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(escape_glob_paths(paths), lineSep="\n")


def _read_file_head(spark: SparkSession, path: str) -> str:
    return "".join(
        f"{row.value}\n" for row in _read_lines(spark, [path]).take(_MAX_HEADER_LINES)
    )


def _parse_layout(file_head: str) -> CsvLayout:
    buffer = io.StringIO(file_head.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header = next(csv.reader(buffer))
    raw_header = buffer.getvalue()[: buffer.tell()]
    return CsvLayout(tuple(header), raw_header[len(raw_header.rstrip("\r\n")) :])
