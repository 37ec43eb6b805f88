"""Detect when the rows of an already loaded file are redelivered in other files.

Compacting or re-exporting an input changes every file's digest without changing any rows, so
loading the new files would duplicate the table. To catch this, a few sample hashes (``witnesses``)
are stored for each loaded file: the minimum and maximum row hash in each hash bucket. The sample is
independent of row order and file format. A file counts as repacked if it is missing and new files
contain most of its sample hashes. A single legitimately repeated row never triggers the check,
unless it was the file's only row.
"""

from pyspark.sql import DataFrame

from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.merging import row_hash_expr
from shopgrade.sources.deliveries import Delivery, RewrittenFileError
from shopgrade.sources.outputs import Outputs

_NUM_HASH_BUCKETS = 8


def validate_and_record_delivery(
    outputs: Outputs, table_name: str, delivery: Delivery, df: DataFrame
) -> None:
    """Record a delivery's sample hashes, or raise ``RewrittenFileError`` if it repacks a loaded file.

    ``df`` contains ``source_file`` and the columns that identify each row. Duplicates of rows in a
    file that still exists are accepted. Only a few hashes per file are shuffled.
    """
    samples_table = outputs.table(f"{table_name}_witnesses", "delivery")
    hashes_df = df.select(
        "source_file",
        *aliased_columns(hash=row_hash_expr(df.drop("source_file").columns)),
    )
    if samples_table.exists:
        loaded_files_df = samples_table.read(
            map(str, range(delivery.since, delivery.number))
        )
        missing_files_df = loaded_files_df.join(delivery.present, "digest", "left_anti")
        if not missing_files_df.isEmpty() and (
            repacked_file := _find_repacked_files(missing_files_df, hashes_df).first()
        ):
            raise RewrittenFileError(
                f"{repacked_file.name} is gone, but new files hold its rows, which {table_name} already has;"
                " restate the table from the whole input, or put the file back to count both"
            )
    bucket_exprs = (
        f"if(pmod(hash, {_NUM_HASH_BUCKETS}) = {bucket}, hash, NULL)"
        for bucket in range(_NUM_HASH_BUCKETS)
    )
    min_max_sql = ", ".join(f"min({expr}), max({expr})" for expr in bucket_exprs)
    samples_df = (
        hashes_df.groupBy("source_file")
        .agg(
            *aliased_columns(
                witnesses=f"array_distinct(array_compact(array({min_max_sql})))"
            )
        )
        .join(delivery.present, "source_file")
        .selectExpr("name", "digest", "witnesses", f"{delivery.number} AS delivery")
    )
    samples_table.write(samples_df, replacing=[str(delivery.number)])


def _find_repacked_files(
    missing_files_df: DataFrame, hashes_df: DataFrame
) -> DataFrame:
    samples_df = missing_files_df.select(
        "name",
        "digest",
        *aliased_columns(n="size(witnesses)", hash="explode(witnesses)"),
    )
    matched_df = hashes_df.select("hash").join(samples_df, "hash").distinct()
    return matched_df.groupBy("name", "digest", "n").count().filter("2 * count > n")
