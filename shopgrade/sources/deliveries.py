"""Incremental file ingestion: tracks which input files have been loaded into a table.

A file is identified by its relative path and content digest, so moving, renaming or re-copying the
input does not trigger a reload. Its full path, size and modification time only avoid rehashing it.

The new files found by a run form a *delivery*. It is written to a log table next to the target
before any of it is applied, and its final commit records the delivery number. After an
interruption, the next run therefore resumes with exactly the same files, even if they have moved.

Loaded rows cannot be rolled back individually. An input that was corrected, compacted or
re-exported is *restated* instead: all its files form one delivery that supersedes all earlier ones.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.files import compute_file_digests, list_file_metadata
from shopgrade.sources.outputs import Load, Outputs, Table
from shopgrade.sources.workspace import staged

_COMPLETED = "deliveries"
_RESTATED = "restatements"
# In a log created by a restatement, marks the first delivery; earlier history is unknown.
_FIRST_LOGGED_KEY = "first logged"
_FILE_METADATA_COLUMNS = ["source_file", "name", "length", "modified_at"]
_FILE_KEY = ["name", "digest"]

# Delivery number reserved for logging a known file's new path or modification time.
_SEEN_FILES_NUMBER = 0


class RewrittenFileError(ValueError):
    """Raised when a file has changed since it was loaded and its rows cannot be rolled back."""


class Delivery(NamedTuple):
    """A batch of files to apply. Its final commit records ``load``; earlier ones use ``progress``.

    Deliveries before ``since`` are superseded. ``present`` holds the ``source_file``, ``name`` and
    ``digest`` of all current input files, and is valid until the next delivery is requested.
    """

    number: int
    since: int
    paths: tuple[str, ...] = ()
    present: DataFrame | None = None

    @property
    def restates(self) -> bool:
        """Whether this delivery overwrites the table instead of adding to it."""
        return self.since == self.number

    @property
    def load(self) -> Load:
        """The commit marker that records this delivery as complete."""
        return Load(_COMPLETED, self.number)

    @property
    def restated(self) -> list[Load]:
        """The commit markers of a restatement: ``load``, and one superseding earlier deliveries."""
        return [self.load, Load(_RESTATED, self.number)]

    @property
    def progress(self) -> str:
        """The load source name used to checkpoint partial progress on this delivery."""
        return f"delivery {self.number} before"


def iter_pending_deliveries(
    outputs: Outputs,
    table_name: str,
    folder: str,
    paths: Sequence[str],
    repeatable: bool = False,
    restate: bool = False,
) -> Iterator[Delivery]:
    """Yield the table's pending deliveries: any interrupted delivery first, then any new files.

    Identical files that coexist in the input are each loaded. A modified file is redelivered if
    the load is idempotent (``repeatable``), and rejected otherwise. A table that does not exist
    yet gets a delivery even if there are no files.

    With ``restate``, the folder is treated as the table's complete input. If any previously loaded
    content is missing from it, or the log is lost, a single restatement is yielded.
    """
    target = outputs.table(table_name)
    log = outputs.table(f"{table_name}_files", "delivery")
    pending = Delivery(
        (target.last_load(_COMPLETED) or 0) + 1, target.last_load(_RESTATED) or 0
    )
    is_interrupted = target.last_load(pending.progress) is not None
    next_number = pending.number + is_interrupted
    is_history_missing = target.exists and (
        not log.exists or log.last_load(_FIRST_LOGGED_KEY) == next_number
    )
    if is_history_missing and not (repeatable or restate):
        raise FileNotFoundError(
            f"{table_name}_files is missing, so files might be added to {table_name} twice"
        )

    files_df = list_file_metadata(outputs.spark, folder, paths)
    empty_log_df = files_df.limit(0).selectExpr("*", "'' AS digest", "0 AS delivery")
    log_df = (
        log.read(map(str, [_SEEN_FILES_NUMBER, *range(pending.since, next_number)]))
        if log.exists
        else empty_log_df
    )
    paths_to_hash = _collect_paths(
        files_df.join(log_df, _FILE_METADATA_COLUMNS, "left_anti")
    )
    if target.exists and not (paths_to_hash or is_interrupted or restate):
        return

    with staged(
        _flag_new_files(_with_digests(files_df, log_df, paths_to_hash), log_df)
    ) as present_df:
        if (
            restate
            and target.exists
            and (
                is_history_missing or not _all_applied_files_present(present_df, log_df)
            )
        ):
            yield _create_restatement(log, present_df, next_number, folder)
            return
        if is_interrupted:
            yield _resume_delivery(pending, present_df, log_df, repeatable)
        if log.exists and not repeatable:
            _check_not_rewritten(present_df, log_df, table_name)
        delivery = Delivery(
            next_number,
            pending.since,
            _collect_paths(present_df.filter("is_new")),
            present_df,
        )
        entries_df = present_df.filter("was_read").selectExpr(
            *_FILE_METADATA_COLUMNS,
            "digest",
            f"if(is_new, {next_number}, {_SEEN_FILES_NUMBER}) AS delivery",
        )
        if paths_to_hash or not target.exists:
            log.write(entries_df, replacing=[str(next_number)])
        if delivery.paths or not target.exists:
            yield delivery


def _all_applied_files_present(present_df: DataFrame, log_df: DataFrame) -> bool:
    applied_df = log_df.filter(f"delivery != {_SEEN_FILES_NUMBER}").select("digest")
    return applied_df.exceptAll(present_df.select("digest")).isEmpty()


def _create_restatement(
    log: Table, present_df: DataFrame, delivery_number: int, folder: str
) -> Delivery:
    """Log and return a restatement of all current input files.

    Seen-file entries are cleared; otherwise a removed file that reappears would look already loaded.
    """
    if not (paths := _collect_paths(present_df)):
        raise FileNotFoundError(
            f"{folder} holds no files, so restating would empty the table"
        )
    entries_df = present_df.selectExpr(
        *_FILE_METADATA_COLUMNS, "digest", f"{delivery_number} AS delivery"
    )
    loads = [] if log.exists else [Load(_FIRST_LOGGED_KEY, delivery_number)]
    log.write(entries_df, [str(delivery_number), str(_SEEN_FILES_NUMBER)], loads)
    return Delivery(delivery_number, delivery_number, paths, present_df)


def _with_digests(
    files_df: DataFrame, log_df: DataFrame, paths_to_hash: Sequence[str]
) -> DataFrame:
    # Partition directories such as client_id=7 hold column values, so include them in the digest.
    partition_path_expr = "array_join(regexp_extract_all(name, '([^/]*=[^/]*/)'), '')"
    hashed_df = files_df.join(
        compute_file_digests(files_df.sparkSession, paths_to_hash), "source_file"
    )
    unchanged_df = files_df.join(
        log_df.select(*_FILE_METADATA_COLUMNS, "digest"), _FILE_METADATA_COLUMNS
    )
    return union_by_name(
        [
            hashed_df.selectExpr(
                *_FILE_METADATA_COLUMNS,
                f"{partition_path_expr} || digest AS digest",
                "true AS was_read",
            ),
            unchanged_df.selectExpr("*", "false AS was_read"),
        ]
    )


def _flag_new_files(files_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Set ``is_new`` on unknown files beyond the number of copies already loaded per digest."""
    known_df = log_df.select(*_FILE_KEY).distinct().selectExpr("*", "true AS is_known")
    applied_counts_df = log_df.groupBy("digest").agg(
        *aliased_columns(applied=f"count_if(delivery != {_SEEN_FILES_NUMBER})")
    )
    copy_number_expr = (
        "row_number() OVER (PARTITION BY digest ORDER BY is_known DESC, name)"
    )
    return (
        files_df.join(known_df, _FILE_KEY, "left")
        .join(applied_counts_df, "digest", "left")
        .fillna({"is_known": False, "applied": 0})
        .selectExpr("*", f"{copy_number_expr} AS copy")
        .selectExpr("*", "NOT is_known AND copy > applied AS is_new")
    )


def _resume_delivery(
    delivery: Delivery, present_df: DataFrame, log_df: DataFrame, allow_missing: bool
) -> Delivery:
    expected_df = log_df.filter(f"delivery = {delivery.number}")
    paths = _collect_paths(
        present_df.join(expected_df.groupBy("digest").count(), "digest").filter(
            "copy <= count"
        )
    )
    if len(paths) < expected_df.count() and not allow_missing:
        raise FileNotFoundError(
            f"delivery {delivery.number} is half applied, but some files are gone"
        )
    return delivery._replace(paths=paths, present=present_df)


def _collect_paths(files_df: DataFrame) -> tuple[str, ...]:
    return tuple(
        sorted(row.source_file for row in files_df.select("source_file").collect())
    )


def _check_not_rewritten(
    present_df: DataFrame, log_df: DataFrame, table_name: str
) -> None:
    if (
        rewritten_file := present_df.filter("is_new")
        .join(log_df, "name", "left_semi")
        .first()
    ):
        raise RewrittenFileError(
            f"{rewritten_file.source_file} has changed since it was added to {table_name}; deliver corrections as"
            " new files, or restate the table from the whole input"
        )
