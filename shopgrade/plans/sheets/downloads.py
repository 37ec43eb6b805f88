"""Load the routing tab and the scorecard workbooks from CSV downloads of their tabs.

Columns are matched by header name, and extra columns are ignored. Raw cell values, duplicate rows
and empty rows are preserved. If any file is missing a required column, has a row with too many
cells or ends inside a quoted cell, nothing is loaded and a ``SchemaError`` identifies the file.
Loading is idempotent.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.functions.expressions import nested_literal, create_small_table
from shopgrade.operators import tabs
from shopgrade.operators.merging import replace_groups
from shopgrade.operators.stacking import union_with_label
from shopgrade.sources import csv_files
from shopgrade.sources.csv_files import CORRUPT_RECORD_COLUMN
from shopgrade.sources.files import list_files_recursive, list_file_metadata
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.schemas import COLUMNS, SchemaError
from shopgrade.sources.workspace import staged

ROUTES = "scorecard_routes"
WEIGHTS = "config_weights"
BANDS = "config_bands"
ROUTING_TAB = "production_agents"

# Required headers for each table's tabs, unless overridden in ``_TAB_HEADER_OVERRIDES``.
_HEADERS_BY_TABLE = {
    WEIGHTS: ("column_name", "date_field", "weight", "rank"),
    BANDS: ("column_name", "low_interval", "high_interval", "grade"),
    ROUTES: ("super_agent", "url"),
}
_TAB_HEADER_OVERRIDES = {
    tabs.METRIC_TAB: ("column_name", "weight", "rank"),
    tabs.WINDOW_TAB: ("date_field", "weight", "rank"),
    tabs.SEGMENT_TAB: ("partition", "weight", "rank"),
}
_HEADER_BY_COLUMN = {"weight_rank": "rank", "segment": "partition"}

_TABLE_BY_TAB = dict.fromkeys(
    [*_TAB_HEADER_OVERRIDES, tabs.LONG_TERM_TAB], WEIGHTS
) | dict.fromkeys([tabs.BAND_TAB, tabs.CHANGE_BAND_TAB, tabs.LEVEL_BAND_TAB], BANDS)

_RANKING_TABS = (tabs.METRIC_TAB, tabs.WINDOW_TAB)
TABS_BY_SCORECARD = {
    "revenue": (*_RANKING_TABS, tabs.SEGMENT_TAB, tabs.BAND_TAB),
    "marketing": (
        *_RANKING_TABS,
        tabs.LONG_TERM_TAB,
        tabs.CHANGE_BAND_TAB,
        tabs.LEVEL_BAND_TAB,
    ),
    "cohort": (*_RANKING_TABS, tabs.BAND_TAB),
}

log = logging.getLogger(__name__)


class _Tab(NamedTuple):
    """Identifies a workbook tab. ``workbook`` is None for the routing tab."""

    workbook: str | None
    tab: str


def load_workbooks(outputs: Outputs, download_dir: str) -> DataFrame:
    """Overwrite the tabs found in ``download_dir`` and return the result of ``get_loaded_rows``.

    The directory may contain ``production_agents.csv``, ``url=<percent-encoded url>/<tab>.csv``
    files, or both. An unrecognized tab is loaded if it has the weights or bands columns.
    Publishes the three configuration tables, ``workbook_tabs``, and ``missing_tabs``, which lists
    the required tabs missing from each live workbook.
    """
    tabs_by_path = {}
    for path, name in _list_tab_files(outputs.spark, download_dir).items():
        workbook_dir, _, tab = name.rpartition("/")
        if workbook_dir.startswith("url=") and "/" not in workbook_dir:
            tabs_by_path[path] = _Tab(
                unquote(workbook_dir.removeprefix("url=")), unquote(tab)
            )
        elif name == ROUTING_TAB:
            tabs_by_path[path] = _Tab(None, tab)
    if not tabs_by_path:
        raise FileNotFoundError(
            f"{download_dir} holds no {ROUTING_TAB}.csv and no url=*/<tab>.csv"
        )
    _load_downloads(outputs, tabs_by_path, replacing=["url", "tab"])
    for scorecard, url, tab in outputs.publish(
        "missing_tabs", missing_tabs(outputs)
    ).collect():
        log.warning("the live %s workbook %s lacks the tab %s", scorecard, url, tab)
    return get_loaded_rows(outputs)


def import_workbook(outputs: Outputs, download_dir: str, url: str) -> None:
    """Overwrite an entire workbook with the ``<tab>.csv`` files in ``download_dir``."""
    names_by_path = _list_tab_files(outputs.spark, download_dir)
    if tabs.METRIC_TAB not in names_by_path.values():
        raise FileNotFoundError(f"{download_dir} holds no {tabs.METRIC_TAB}.csv")
    tabs_by_path = {
        path: _Tab(url, name) for path, name in names_by_path.items() if "/" not in name
    }
    _load_downloads(outputs, tabs_by_path, replacing=["url"])


def get_loaded_rows(outputs: Outputs) -> DataFrame:
    """Return each configuration row with its source location, ``cells`` and validation error."""
    dfs_by_table = {}
    for table, validate in {
        WEIGHTS: tabs.typed_weights,
        BANDS: tabs.typed_bands,
    }.items():
        id_column, *columns = COLUMNS[table]
        df = outputs.table(table).read()
        header_override = nested_literal(
            _TAB_HEADER_OVERRIDES, "map<string, array<string>>"
        )[df.tab]
        map_entries_sql = ", ".join(
            f"'{_HEADER_BY_COLUMN.get(name, name)}', {name}" for name in columns
        )
        dfs_by_table[table] = (
            df.withColumn(
                "header",
                F.coalesce(header_override, F.lit(list(_HEADERS_BY_TABLE[table]))),
            )
            .join(validate(df).select(id_column, "problem"), id_column)
            .selectExpr(
                "*", f"transform(header, name -> map({map_entries_sql})[name]) AS cells"
            )
        )
    dfs_by_table[ROUTES] = (
        outputs.table(ROUTES)
        .read()
        .selectExpr("*", f"'{ROUTING_TAB}' AS tab", "array(super_agent, url) AS cells")
    )
    return union_with_label("source", dfs_by_table).select(
        "source", "url", "tab", "row_no", "cells", "problem"
    )


def missing_tabs(outputs: Outputs) -> DataFrame:
    """Return the required tabs missing from each live workbook. Empty tabs count as present."""
    required_tabs = nested_literal(TABS_BY_SCORECARD, "map<string, array<string>>")[
        F.col("tree_name")
    ]
    routes_df = (
        outputs.table(ROUTES).read().withColumnRenamed("super_agent", "tree_name")
    )
    return (
        routes_df.groupBy("tree_name")
        .agg(F.min_by("url", "route_id").alias("url"))
        .withColumn("tab", F.explode(required_tabs))
        .join(outputs.table("workbook_tabs").read(), ["url", "tab"], "left_anti")
        .select("tree_name", "url", "tab")
    )


def _list_tab_files(spark: SparkSession, download_dir: str) -> dict[str, str]:
    """Map each CSV file's path to its name relative to ``download_dir``, without the extension."""
    paths = [
        path
        for path in list_files_recursive(spark, download_dir)
        if path.endswith(".csv")
    ]
    names_by_path = dict(
        list_file_metadata(spark, download_dir, paths)
        .select("source_file", "name")
        .collect()
    )
    if len(names_by_path) < len(paths):
        raise SchemaError(f"{min(paths - names_by_path.keys())} has no header")
    return {path: name.removesuffix(".csv") for path, name in names_by_path.items()}


def _load_downloads(
    outputs: Outputs, tabs_by_path: Mapping[str, _Tab], replacing: list[str]
) -> None:
    """Load the files, committing routes last so a new workbook goes live only when complete."""
    spark = outputs.spark
    layouts = csv_files.detect_csv_layouts(spark, list(tabs_by_path))
    files_df = _build_file_metadata(spark, tabs_by_path, layouts)
    tabs_df = files_df.filter(f"source != '{ROUTES}'").selectExpr(
        "workbook AS url", "tab"
    )
    with staged(_read_download_rows(files_df, layouts)) as raw_df:
        csv_files.check_not_truncated(raw_df)
        if corrupt_row := raw_df.filter(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL").first():
            raise SchemaError(
                f"row {corrupt_row.row_no} of {corrupt_row.source_file} has too many cells"
            )
        for table in (WEIGHTS, BANDS):
            replace_groups(
                outputs.table(table),
                tabs_df.select(*replacing),
                _select_table_rows(raw_df, table),
            )
        replace_groups(
            outputs.table("workbook_tabs"), tabs_df.select(*replacing), tabs_df
        )
        if (
            _Tab(None, ROUTING_TAB) in tabs_by_path.values()
            or not outputs.table(ROUTES).exists
        ):
            outputs.publish(ROUTES, _select_table_rows(raw_df, ROUTES))


def _build_file_metadata(
    spark: SparkSession,
    tabs_by_path: Mapping[str, _Tab],
    layouts: csv_files.PathsByLayout,
) -> DataFrame:
    """Return one row per file with its tab, target table (``source``) and required ``header``."""
    records = []
    for layout, paths in layouts.items():
        matching_tables = (
            table
            for table in (WEIGHTS, BANDS)
            if {*_HEADERS_BY_TABLE[table]} <= {*layout.header}
        )
        inferred_table = next(matching_tables, None)
        for path in paths:
            tab_ref = tabs_by_path[path]
            table = (
                ROUTES
                if tab_ref.workbook is None
                else _TABLE_BY_TAB.get(tab_ref.tab, inferred_table)
            )
            if table is None:
                log.info("skipping %s, which holds neither weights nor bands", path)
                continue
            header = _TAB_HEADER_OVERRIDES.get(tab_ref.tab, _HEADERS_BY_TABLE[table])
            csv_files.require_columns({layout: [path]}, header)
            metadata = {"source_file": path, "source": table, "header": header}
            records.append(tab_ref._asdict() | metadata)
    string_fields_ddl = ", ".join(
        f"{name} string" for name in (*_Tab._fields, "source_file", "source")
    )
    return create_small_table(
        spark, records, f"{string_fields_ddl}, header array<string>"
    )


def _read_download_rows(
    files_df: DataFrame, layouts: csv_files.PathsByLayout
) -> DataFrame:
    """Read all rows, numbered per file, with a ``cells`` map keyed by the tab's header names."""
    known_headers = sorted(
        set().union(*_HEADERS_BY_TABLE.values(), *_TAB_HEADER_OVERRIDES.values())
    )
    map_entries_sql = ", ".join(f"'{name}', `{name}`" for name in known_headers)
    matching_layouts = {
        layout: paths
        for layout, paths in layouts.items()
        if {*known_headers} & {*layout.header}
    }
    raw_df = csv_files.read_cells(
        files_df.sparkSession, matching_layouts, known_headers
    ).join(files_df, "source_file")
    return raw_df.selectExpr(
        *files_df.columns,
        CORRUPT_RECORD_COLUMN,
        "row_number() OVER (PARTITION BY source_file ORDER BY line) AS row_no",
        f"map_filter(map({map_entries_sql}), (name, cell) -> array_contains(header, name)) AS cells",
    )


def _select_table_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Project a table's rows to its schema plus ``row_no``. Missing cells become empty strings."""
    id_column, *columns = COLUMNS[table]
    column_exprs = {
        name: f"coalesce(cells['{_HEADER_BY_COLUMN.get(name, name)}'], '')"
        for name in columns
    }
    if table == ROUTES:
        column_exprs[id_column] = "bigint(row_no)"
    else:
        column_exprs |= {
            id_column: "xxhash64(workbook, tab, row_no)",
            "url": "workbook",
            "tab": "tab",
        }
    table_df = raw_df.filter(f"source = '{table}'")
    return table_df.selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in COLUMNS[table]), "row_no"
    )
