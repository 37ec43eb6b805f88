"""Published tables: file-based tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table and a merge
cannot read the data it replaces. Here every write goes to a new folder, and a small commit file
then lists the table's data folders and applied loads. Nothing is ever deleted;
``Table.retired_folders`` lists unreferenced folders for a retention job to clean up.
"""

import dataclasses
import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopgrade.operators.stacking import union_by_name
from shopgrade.session import run_concurrently
from shopgrade.sources.folders import Folder
from shopgrade.sources.workspace import create_scratch_folder

_DEFAULT_PARTITION = "all"
_COMMIT_FILE = "commits/{:012d}.json"

# A (partition name, folder) pair for each set of files written.
_WrittenPartitions = list[tuple[str, str]]


class Load(NamedTuple):
    """Identifies a batch of changes. Loads from a source are applied in ``number`` order."""

    source: str
    number: int = 0


@dataclasses.dataclass(frozen=True)
class _Commit:
    partition: str | None
    order: Sequence[str]
    file_format: str
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = dataclasses.field(default_factory=dict)
    added: Sequence[str] = ()
    loads: dict[str, int] = dataclasses.field(default_factory=dict)


class Table:
    """A published table that supports one writer at a time.

    ``partition`` is a low-cardinality expression, such as a month. Merges rewrite only the
    affected partitions. ``order`` sorts each file, so that readers can skip row groups.
    This layout cannot change after the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        order: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._commit = self._latest_commit() or _Commit(partition, order, file_format)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._commit.version > 0

    @property
    def partitions(self) -> list[str]:
        """The names of the stored partitions."""
        return sorted(self._commit.folders)

    @property
    def partition_name(self) -> Column:
        """The column expression for a row's partition name."""
        if not self._commit.partition:
            return F.lit(_DEFAULT_PARTITION)
        return F.expr(f"coalesce(string({self._commit.partition}), 'none')")

    def last_load(self, source: str) -> int | None:
        """Return the number of the latest load applied from a source, if any."""
        return self._commit.loads.get(source)

    def has_applied(self, load: Load) -> bool:
        """Return whether a load has already been applied to the table."""
        last_number = self.last_load(load.source)
        return last_number is not None and last_number >= load.number

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names of the given rows."""
        if not self._commit.partition:
            return [_DEFAULT_PARTITION]
        return [
            row.part
            for row in self._with_part(rows).select("part").distinct().collect()
        ]

    def arrange(
        self, rows: DataFrame, keys: Sequence[str], num_tasks: int
    ) -> DataFrame:
        """Add ``part`` and range-partition the rows so that each task has few table partitions.

        Neither grouping by ``part`` and the keys nor writing the result then needs another shuffle.
        """
        return self._with_part(rows).repartitionByRange(num_tasks, "part", *keys)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Add ``part`` and rebalance on it: a small partition gets one task, a large one several."""
        return self._with_part(rows).hint("rebalance", "part")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        folders = self._commit.folders
        selected = folders if partitions is None else set(partitions)
        return self._read_folders(
            folder for name in selected for folder in folders.get(name, ())
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        return self._read_folders(self._commit.added)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the new snapshot."""
        self.write(rows, replacing=self.partitions)
        return self.read()

    def replace_in_parts(
        self, builders: Iterable[Callable[[], DataFrame]]
    ) -> DataFrame:
        """Like ``replace``, but build and write several DataFrames concurrently."""

        def build_and_write(
            builder: Callable[[], DataFrame],
        ) -> tuple[DataFrame, _WrittenPartitions]:
            df = builder()
            return self.spark.read.schema(df.schema).parquet(), self._write_files(df)

        schema_dfs, written = zip(
            *run_concurrently(
                partial(build_and_write, builder) for builder in builders
            ),
            strict=True,
        )
        self._record(
            list(chain(*written)), union_by_name(schema_dfs).schema, self.partitions, ()
        )
        return self.read()

    def write(
        self,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        loads: Iterable[Load] = (),
        arranged: bool = False,
    ) -> None:
        """Drop the ``replacing`` partitions, append the rows and record the loads in one commit.

        Rows that are already ``arranged`` are written without a shuffle.
        """
        self._record(self._write_files(rows, arranged), rows.schema, replacing, loads)

    @contextmanager
    def appending(self, arranged: DataFrame, load: Load) -> Iterator[DataFrame]:
        """Write pre-partitioned rows, yield the written data, and commit if the block succeeds."""
        written = self._write_files(arranged, arranged=True)
        paths = [f"{self._folder.path}/{folder}" for _, folder in written]
        yield self.spark.read.load(paths, self._commit.file_format, arranged.schema)
        self._record(written, arranged.schema, (), [load])

    def retired_folders(self) -> list[str]:
        """List folders left by overwritten partitions or failed writes. Unsafe while a job writes."""
        referenced = set(chain(*self._commit.folders.values()))
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for write_folder in (f"data/{name}" for name in self._folder.names("data")):
            candidates += (
                dict(self._partitions_in(write_folder)).values()
                if write_folder in referenced_parents
                else [write_folder]
            )
        return [
            f"{self._folder.path}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def _record(
        self,
        written: _WrittenPartitions,
        schema: StructType,
        replacing: Iterable[str],
        loads: Iterable[Load],
    ) -> None:
        dropped_partitions = set(replacing)
        folders = {
            k: v for k, v in self._commit.folders.items() if k not in dropped_partitions
        }
        for name, folder in written:
            folders[name] = [*folders.get(name, ()), folder]
        commit = dataclasses.replace(
            self._commit,
            version=self._commit.version + 1,
            schema=schema.jsonValue(),
            folders=folders,
            added=[folder for _, folder in written],
            loads=self._commit.loads | dict(loads),
        )
        self._folder.create(
            _COMMIT_FILE.format(commit.version), json.dumps(vars(commit))
        )
        self._commit = commit

    def _latest_commit(self) -> _Commit | None:
        """Find the latest commit by exponential search.

        Versions are contiguous, so there is no need to list a streaming table's long commit log.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_COMMIT_FILE.format(version))

        upper_bound = next(2**n for n in count() if is_missing(2**n))
        if version := bisect_left(range(1, upper_bound), True, key=is_missing):
            return _Commit(
                **json.loads(self._folder.first_line(_COMMIT_FILE.format(version)))
            )
        return None

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", self.partition_name)

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        schema = StructType.fromJson(self._commit.schema)
        return self.spark.read.load(paths, self._commit.file_format, schema)

    def _write_files(
        self, rows: DataFrame, arranged: bool = False
    ) -> _WrittenPartitions:
        folder = f"data/{uuid4().hex}"
        path = f"{self._folder.path}/{folder}"
        if not self._commit.partition:
            rows.write.save(path, self._commit.file_format)
            return [(_DEFAULT_PARTITION, folder)]
        partitioned_df = self._with_part(rows) if arranged else self.gather(rows)
        sorted_df = partitioned_df.sortWithinPartitions("part", *self._commit.order)
        sorted_df.write.save(path, self._commit.file_format, partitionBy="part")
        return self._partitions_in(folder)

    def _partitions_in(self, folder: str) -> _WrittenPartitions:
        partition_folders = [
            name for name in self._folder.names(folder) if name.startswith("part=")
        ]
        return [
            (name.removeprefix("part="), f"{folder}/{name}")
            for name in partition_folders
        ]


class Outputs:
    """A job's output folder. Defaults to a scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or create_scratch_folder(spark))

    def table(self, name: str, partition: str | None = None, **table_options) -> Table:
        """Return the named table, whether or not it has been published."""
        return Table(self.spark, f"{self.folder}/{name}", partition, **table_options)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named table and return the new snapshot."""
        return self.table(name).replace(rows)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        published = run_concurrently(
            partial(self.publish, name, df) for name, df in tables.items()
        )
        return dict(zip(tables, published, strict=True))
