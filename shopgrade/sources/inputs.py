"""Input table readers for fact feeds, orders, manually maintained sheets and configuration."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shopgrade.session import run_concurrently
from shopgrade.sources.files import get_input_files, escape_glob_paths
from shopgrade.sources.folders import Folder
from shopgrade.sources.outputs import Table
from shopgrade.sources.schemas import (
    FEEDS,
    SchemaError,
    conform_to_schema,
    get_schema_ddl,
)
from shopgrade.sources.streams import read_validated_stream

_SHEET_TABLES = ("scorecard_routes", "config_weights", "config_bands", "spend_sheet")


@dataclass(frozen=True)
class Inputs:
    """Reads input tables by name and validates their required columns.

    A table is ``<name>.parquet`` (a file or a folder), ``<name>.json`` (JSON lines), a published
    table ``<name>``, or, for a manually maintained sheet, its download ``<name>.csv``.
    """

    spark: SparkSession
    folder: str
    narrow: Callable[[DataFrame], DataFrame] | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def read(self, name: str) -> DataFrame:
        """Read a table, applying the ``narrow`` filter if it is a fact feed."""
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._open(name), name)
        df = self._opened[name]
        return self.narrow(df) if self.narrow and name in FEEDS else df

    def read_all(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Read several tables by name, listing their files concurrently."""
        tables = run_concurrently(partial(self.read, name) for name in names)
        return dict(zip(names, tables, strict=True))

    def with_table(self, name: str, df: DataFrame) -> Self:
        """Return a copy of these inputs with one table overridden by ``df``."""
        return replace(self, _opened=self._opened | {name: conform_to_schema(df, name)})

    def files(self, name: str) -> tuple[str, list[str]]:
        """Return a table's location and the paths of its files."""
        return self._locate(name)[0], get_input_files(self.read(name))

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read only the given files of a table."""
        return (
            conform_to_schema(self._open(name, paths), name)
            if paths
            else self.read(name).limit(0)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a Parquet table's existing and new files. Other formats raise ``SchemaError``."""
        path, table_format = self._locate(name)
        if table_format != "parquet":
            raise SchemaError(
                f"{path} cannot be streamed; deliver Parquet files to {name}.parquet"
            )
        return read_validated_stream(self.spark, self.folder, name, files_per_batch)

    def _locate(self, name: str) -> tuple[str, str]:
        folder = Folder(self.spark, self.folder)
        for table_format in (
            ("parquet", "json", "csv") if name in _SHEET_TABLES else ("parquet", "json")
        ):
            if folder.has(f"{name}.{table_format}"):
                return f"{folder.path}/{name}.{table_format}", table_format
        if folder.has(f"{name}/commits"):
            return f"{folder.path}/{name}", "published"
        raise FileNotFoundError(f"{folder.path} has no table named {name}")

    def _open(self, name: str, files: Sequence[str] = ()) -> DataFrame:
        path, table_format = self._locate(name)
        reader = self.spark.read
        paths = escape_glob_paths(files) or [path]
        if table_format == "published":
            df = Table(self.spark, path).read()
            return reader.schema(df.schema).parquet(*paths) if files else df
        if any(f"/{name}.{table_format}/" in file for file in files):
            # Set basePath to preserve partition columns when reading individual files.
            reader = reader.option("basePath", path)
        if table_format == "parquet":
            return reader.parquet(*paths)
        if table_format == "json":
            return reader.json(paths, get_schema_ddl(name), mode="FAILFAST")
        csv_options = {
            "header": True,
            "enforceSchema": False,
            "multiLine": True,
            "escape": '"',
        }
        return reader.csv(
            paths, get_schema_ddl(name), mode="FAILFAST", **csv_options
        ).fillna("")
