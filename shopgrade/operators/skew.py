"""Skew mitigation for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgrade.functions.expressions import aliased_columns

NUM_SALTS = 1_024
ROWS_PER_SHARD = 2_000


def with_group_aggregates(
    rows: DataFrame, group: Sequence[str], identity: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group-level aggregates to each row, using a salted aggregation instead of a window.

    Each aggregate is a function (min, max or sum) and its argument. Rows are salted by
    ``identity``, so only a group's partial aggregates are ever shuffled to a single task.
    """
    salted_keys = [*group, "salt"]
    salted_df = rows.selectExpr("*", f"pmod(xxhash64({identity}), {NUM_SALTS}) AS salt")
    partial_aggs = {
        name: f"{function}({value})" for name, (function, value) in aggregates.items()
    }
    final_aggs = {
        name: f"{function}({name})" for name, (function, _) in aggregates.items()
    }
    summary_df = (
        salted_df.groupBy(*salted_keys)
        .agg(*aliased_columns(**partial_aggs))
        .groupBy(*group)
        .agg(*aliased_columns(**final_aggs, salts="collect_list(salt)"))
        .selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
    )
    # Prevent a broadcast: the optimizer's size estimate for the summary ignores the explode.
    return salted_df.join(summary_df.hint("merge"), salted_keys).drop("salt")


def with_shard(rows: DataFrame, group: Sequence[str], identity: str) -> DataFrame:
    """Add a ``shard`` number that splits large groups evenly and is 0 for all other groups."""
    return with_group_aggregates(
        rows, group, identity, group_size=("sum", "1")
    ).selectExpr(
        "* EXCEPT (group_size)", f"{shard_expr(identity, 'group_size')} AS shard"
    )


def shard_expr(identity: str, group_size: str) -> str:
    """Return a SQL expression for a row's shard number in a group of the given size."""
    return f"pmod(xxhash64({identity}), ceil({group_size} / {ROWS_PER_SHARD}))"


def replicate_to_shards(
    rows: DataFrame, sharded_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Replicate a group's rows to each of its shards, dropping groups that have no shards."""
    return rows.join(sharded_df.select(*group, "shard").distinct(), list(group))


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: str, bucket: str, value: str
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of a value without sorting a group in one task.

    ``bucket`` is a coarser, non-null version of ``order``, such as the day of a timestamp. Each
    bucket is sorted independently and offset by the total of the preceding buckets. Rows that tie
    on ``order`` share a running total. The input is read twice, so materialize it first if it is
    expensive to compute.
    """
    bucket_keys = [*group, "bucket"]
    partition_clause = f"PARTITION BY {', '.join(group)}"
    bucketed_df = rows.selectExpr("*", f"{bucket} AS bucket")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*aliased_columns(subtotal=f"sum({value})"))
        .selectExpr(
            *bucket_keys,
            f"sum(subtotal) OVER ({partition_clause} ORDER BY bucket) - subtotal AS carried",
            f"sum(subtotal) OVER ({partition_clause}) AS group_total",
        )
    )
    return bucketed_df.join(offsets_df, bucket_keys).selectExpr(
        "* EXCEPT (bucket, carried)",
        f"carried + sum({value}) OVER ({partition_clause}, bucket ORDER BY {order}) AS running_total",
    )


def magnitude_bucket_expr(value: str) -> str:
    """Return a SQL expression mapping a double to ordered log-scale buckets about 0.1% wide."""
    return f"floor(signum({value}) * log1p(abs({value}) * 1e9) * 1000)"
