"""Helpers for input file paths, metadata and content digests."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.expressions import aliased_columns
from shopgrade.sources.folders import Folder

_GLOB_CHAR_PATTERN = r"[*?\[\]{}\\]"


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of a DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """List the file paths under a folder recursively, excluding hidden files."""
    return get_input_files(spark.read.text(str(folder), recursiveFileLookup=True))


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so that Spark reads a name such as ``tab [2].csv`` literally."""
    return [re.sub(_GLOB_CHAR_PATTERN, r"\\\g<0>", path) for path in paths]


def with_source(records: DataFrame) -> DataFrame:
    """Add a ``source_file`` column with each record's input file path."""
    decoded_expr = "url_decode(replace(input_file_name(), '+', '%2B'))"
    path_expr = (
        f"if(contains(input_file_name(), '%'), {decoded_expr}, input_file_name())"
    )
    return records.selectExpr("*", f"{path_expr} AS source_file")


def list_file_metadata(
    spark: SparkSession, folder: str, paths: Iterable[str]
) -> DataFrame:
    """Return the ``name``, size and modification time of each non-empty ``source_file``.

    ``name`` is the path relative to ``folder``. If ``folder`` is a glob, it starts at the first
    segment with a wildcard; if ``folder`` is a single file, it is the file name.
    """
    base_path = re.sub(f"(^|/)[^/]*{_GLOB_CHAR_PATTERN}.*", "", str(folder))
    depth = Folder(spark, base_path or ".").depth()
    relative_path_expr = (
        f"regexp_extract(source_file, '^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{depth}}}/(.+)')"
    )
    return with_source(
        spark.read.load(escape_glob_paths(paths), "binaryFile")
    ).selectExpr(
        "source_file",
        f"{relative_path_expr} AS name",
        "length",
        "modificationTime AS modified_at",
    )


def compute_file_digests(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Compute a 128-bit ``digest`` of each ``source_file``, regardless of format.

    The bytes are split on line feeds and the line hashes are summed. This lets many tasks hash a
    large file without any holding all of it in memory, and makes the digest ignore line order.
    """
    lines_df = with_source(spark.read.text(escape_glob_paths(paths), lineSep="\n"))
    hashed_df = lines_df.select(
        "source_file", *aliased_columns(a="xxhash64(1, value)", b="xxhash64(2, value)")
    )
    hash_sums = ", ".join(
        f"sum(shiftright({h}, 32)), sum(shiftright({h} << 32, 32))" for h in "ab"
    )
    return hashed_df.groupBy("source_file").agg(
        *aliased_columns(digest=f"md5(concat_ws(' ', {hash_sums}))")
    )
