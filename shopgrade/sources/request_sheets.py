"""Sync the scorecard requests table with CSV downloads of manually maintained sheet tabs.

Each download is a snapshot of one tab. Loading it replaces the tab's previous version row by row:

* ``run_requests`` holds the current requests, each with its ``request_tab``.
* ``removed_requests`` holds requests that were deleted in a later version.
* ``request_tabs`` records every loaded version with a digest of its cells.
* ``unreadable_run_requests`` holds the quarantined rows of the current versions.

``run_requests`` is committed last, and that commit completes the load. If a load is interrupted,
the next one reuses its load number and overwrites whatever it wrote to the other tables.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.expressions import nested_literal, create_small_table
from shopgrade.operators.matching import match_rows
from shopgrade.operators.merging import (
    NUM_BUCKETS,
    hash_bucket_expr,
    compute_fingerprints,
    replace_groups,
)
from shopgrade.operators.stacking import union_by_name
from shopgrade.session import run_concurrently
from shopgrade.sources import csv_files
from shopgrade.sources.csv_files import CORRUPT_RECORD_COLUMN
from shopgrade.sources.files import list_files_recursive, list_file_metadata
from shopgrade.sources.outputs import Load, Outputs, Table
from shopgrade.sources.schemas import COLUMNS
from shopgrade.sources.workspace import staged

REQUIRED_COLUMNS = ("client_id", "input_date", "tree_name")

_SHEET_COLUMNS = [*REQUIRED_COLUMNS, "filters"]
_MATCH_KEY = ["request_tab", "cells_digest"]
_STORED_COLUMNS = [*COLUMNS["run_requests"], *_MATCH_KEY, "added_in"]
_LOADS, _IDS = "downloads", "request ids"

log = logging.getLogger(__name__)


def load_requests(outputs: Outputs, folder: str, tab: str | None = None) -> DataFrame:
    """Sync ``run_requests`` with the downloads in a folder and return the table.

    Each file ``<tab>.csv`` or subfolder ``<tab>`` is one download. If ``tab`` is given, all files
    belong to that tab. Rows present in the previous version keep their IDs, and IDs are never
    reused. Tabs without a download are unchanged. A download with a new name but previously loaded
    content adds no requests: it is treated as a duplicate, or as a rename if the old name is absent.

    Columns are matched by header. Every download must have ``client_id``, ``input_date`` and
    ``tree_name``, or nothing is loaded; ``filters`` (JSON) is optional. Values are stored as entered,
    and empty or duplicate rows still count as requests. Rows with too many cells or invalid filters
    are quarantined. A download that ends inside a quoted cell is rejected as truncated.
    """
    spark = outputs.spark
    load_number = get_latest_load_number(outputs) + 1
    paths = list_files_recursive(spark, folder)
    layouts = csv_files.detect_download_layouts(spark, paths)
    csv_files.require_columns(layouts, REQUIRED_COLUMNS)

    tab_name_col = (
        F.lit(tab) if tab else F.regexp_replace("name", r"(?i)/.*|\.csv$", "")
    )
    files_df = list_file_metadata(spark, folder, paths).select(
        "source_file", tab_name_col.alias("request_tab")
    )
    raw_df = csv_files.read_cells(spark, layouts, _SHEET_COLUMNS).join(
        files_df, "source_file"
    )
    max_request_id = _requests_table(outputs).last_load(_IDS) or 0
    with staged(_parse_requests(raw_df, max_request_id + 1, load_number)) as parsed_df:
        csv_files.check_not_truncated(parsed_df)
        digests_df = compute_fingerprints(parsed_df.select(*_MATCH_KEY), "request_tab")
        tabs_df = (
            files_df.select("request_tab")
            .distinct()
            .join(digests_df, "request_tab", "left")
        )
        download_digests = dict(tabs_df.fillna(0).collect())
        replaced_tabs = _find_replaced_tabs(outputs, download_digests, load_number)
        if replaced_tabs or not _requests_table(outputs).exists:
            _log_versions(outputs, download_digests, replaced_tabs, load_number)
            _apply_request_changes(
                outputs,
                parsed_df.filter(F.col("request_tab").isin(*replaced_tabs)),
                replaced_tabs,
                load_number,
            )
    return _requests_table(outputs).read()


def get_latest_load_number(outputs: Outputs) -> int:
    """Return the number of the last load that changed the requests, or 0 if there is none."""
    return _requests_table(outputs).last_load(_LOADS) or 0


def get_changes_since(outputs: Outputs, load_number: int) -> DataFrame:
    """Diff the current requests against a given load, setting ``change`` to kept, added or removed."""
    later_loads = map(str, range(load_number + 1, get_latest_load_number(outputs) + 1))
    removed_df = (
        _removed_requests_table(outputs)
        .read(later_loads)
        .filter(f"added_in <= {load_number}")
    )
    current_df = _requests_table(outputs).read()
    return union_by_name(
        [
            current_df.selectExpr(
                *_STORED_COLUMNS,
                f"if(added_in > {load_number}, 'added', 'kept') AS change",
            ),
            removed_df.selectExpr(*_STORED_COLUMNS, "'removed' AS change"),
        ]
    )


def _requests_table(outputs: Outputs) -> Table:
    return outputs.table("run_requests", hash_bucket_expr(["request_tab"], NUM_BUCKETS))


def _removed_requests_table(outputs: Outputs) -> Table:
    return outputs.table("removed_requests", "removed_in")


def _tab_versions_table(outputs: Outputs) -> Table:
    return outputs.table("request_tabs", "load")


def _parse_requests(raw_df: DataFrame, first_id: int, load_number: int) -> DataFrame:
    # Wrap the array in an object so a partial schema match is flagged as corrupt, not partly parsed.
    json_expr = """'{"filters":' || if(trim(filters) = '', 'null', filters) || ',"whole":true}'"""
    json_schema = f"filters {COLUMNS['run_requests']['filters']}, whole boolean, {CORRUPT_RECORD_COLUMN} string"
    parsed_col = F.from_json(F.expr(json_expr), json_schema, csv_files.READ_OPTIONS)
    return raw_df.withColumn("parsed", parsed_col).selectExpr(
        "*",
        f"sha2(to_json(array({', '.join(_SHEET_COLUMNS)}, {CORRUPT_RECORD_COLUMN})), 256) AS cells_digest",
        f"{first_id} + monotonically_increasing_id() AS request_id",
        "current_timestamp() AS requested_at",
        f"{load_number} AS added_in",
        f"""CASE WHEN {CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'malformed'
                 WHEN parsed.{CORRUPT_RECORD_COLUMN} IS NOT NULL OR parsed.whole IS NULL THEN 'bad_filters'
                 END AS reason""",
    )


def _find_replaced_tabs(
    outputs: Outputs, download_digests: Mapping[str, int], load_number: int
) -> dict[str, str]:
    """Map each download that needs loading to the name of the tab it replaces."""
    current_digests, seen_digests = {}, set()
    if _tab_versions_table(outputs).exists:
        versions_df = (
            _tab_versions_table(outputs).read().filter(f"load < {load_number}")
        )
        latest_df = versions_df.groupBy("request_tab").agg(F.max_by("digest", "load"))
        current_digests = dict(latest_df.dropna().collect())
        seen_df = versions_df.filter(
            versions_df.digest.isin(*download_digests.values())
        ).select("digest")
        seen_digests = {row.digest for row in seen_df.distinct().collect()}

    missing_tabs_by_digest = {
        digest: tab
        for tab, digest in sorted(current_digests.items())
        if tab not in download_digests
    }
    replaced_tabs = {}
    for tab, digest in sorted(download_digests.items()):
        if digest == current_digests.get(tab):
            continue
        if tab in current_digests or digest not in seen_digests:
            replaced_tabs[tab] = tab
        elif digest in missing_tabs_by_digest:
            replaced_tabs[tab] = missing_tabs_by_digest.pop(digest)
        else:
            log.info("skipping %s, which is a copy of an earlier download", tab)
    return replaced_tabs


def _log_versions(
    outputs: Outputs,
    download_digests: Mapping[str, int],
    replaced_tabs: Mapping[str, str],
    load_number: int,
) -> None:
    """Record the loaded tab versions, with a null digest as a tombstone for a renamed tab's old name."""
    digests = dict.fromkeys(replaced_tabs.values()) | {
        tab: download_digests[tab] for tab in replaced_tabs
    }
    rows = [
        {"request_tab": tab, "digest": digest, "load": load_number}
        for tab, digest in digests.items()
    ]
    versions_df = create_small_table(
        outputs.spark, rows, "request_tab string, digest long, load int"
    )
    _tab_versions_table(outputs).write(versions_df, replacing=[str(load_number)])


def _apply_request_changes(
    outputs: Outputs,
    parsed_df: DataFrame,
    replaced_tabs: Mapping[str, str],
    load_number: int,
) -> None:
    requests_table = _requests_table(outputs)
    tab_rows = [
        {"request_tab": tab} for tab in {*replaced_tabs, *replaced_tabs.values()}
    ]
    tabs_df = create_small_table(outputs.spark, tab_rows, "request_tab string")
    valid_df = parsed_df.filter("reason IS NULL").withColumn(
        "filters", F.col("parsed.filters")
    )
    new_df = valid_df.select(*_STORED_COLUMNS)
    old_df = new_df.limit(0)
    if requests_table.exists:
        tab_rename_map = nested_literal(
            {old_tab: tab for tab, old_tab in replaced_tabs.items()},
            "map<string, string>",
        )
        stored_df = requests_table.read(requests_table.partitions_of(tabs_df))
        old_df = stored_df.withColumn(
            "request_tab", tab_rename_map[stored_df.request_tab]
        )
        old_df = old_df.filter("request_tab IS NOT NULL").select(*_STORED_COLUMNS)

    invalid_df = parsed_df.filter("reason IS NOT NULL")
    invalid_df = invalid_df.select(
        "request_tab", *_SHEET_COLUMNS, CORRUPT_RECORD_COLUMN, "source_file", "reason"
    )
    with staged(match_rows(old_df, new_df, _MATCH_KEY, "request_id")) as diff_df:
        removed_df = diff_df.filter("change = 'removed'").selectExpr(
            *_STORED_COLUMNS, f"{load_number} AS removed_in"
        )
        max_request_id, *_ = run_concurrently(
            [
                lambda: diff_df.agg(F.max("request_id")).first()[0] or 0,
                lambda: _removed_requests_table(outputs).write(
                    removed_df, replacing=[str(load_number)]
                ),
                lambda: replace_groups(
                    outputs.table("unreadable_run_requests"), tabs_df, invalid_df
                ),
            ]
        )
        loads = [
            Load(_LOADS, load_number),
            Load(_IDS, max(max_request_id, requests_table.last_load(_IDS) or 0)),
        ]
        replace_groups(
            requests_table,
            tabs_df,
            diff_df.filter("change != 'removed'").drop("change"),
            loads,
        )
