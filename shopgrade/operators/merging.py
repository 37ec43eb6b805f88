"""Merge changes into published tables.

Each merge rewrites only the affected partitions and commits atomically, so an interrupted merge
leaves the table unchanged. Key comparisons are null-safe.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.sizing import ROWS_PER_TASK, tasks_for
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.outputs import Load, Table
from shopgrade.sources.workspace import staged

# Number of hash buckets for tables with scattered updates. It should be high enough that a
# typical update leaves most buckets untouched.
NUM_BUCKETS = 32

# This many short keys, such as (client, date), take about 50 MB in a hash table.
MOST_GROUPS_TO_BROADCAST = 250_000


def hash_bucket_expr(keys: Sequence[str], buckets: int) -> str:
    """Return a partition expression that distributes keys evenly across hash buckets."""
    return f"pmod(xxhash64({', '.join(keys)}), {buckets})"


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return _join_on_keys(rows, other, keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return _join_on_keys(rows, other, keys, "left_anti")


def latest(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Map-side aggregation handles hot keys."""
    payload = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    latest_df = rows.groupBy(*keys).agg(
        *aliased_columns(newest=f"max_by(struct({payload}), {version})")
    )
    return latest_df.selectExpr(*keys, "newest.*")


def row_hash_expr(columns: Sequence[str]) -> str:
    """Return SQL that hashes the columns. ``xxhash64`` skips nulls, so flags mark their positions."""
    return (
        "xxhash64(" + ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns) + ")"
    )


def compute_fingerprints(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute a ``fingerprint`` of each key's rows to detect inserts, updates and deletes.

    Key columns are not hashed, so keys with the same rows have the same fingerprint.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    hash_half_sums = (
        "sum(shiftright(hash, 32)), sum(shiftright(shiftleft(hash, 32), 32))"
    )
    return (
        rows.selectExpr(*keys, f"{row_hash_expr(value_cols)} AS hash")
        .groupBy(*keys)
        .agg(*aliased_columns(fingerprint=f"xxhash64(count(*), {hash_half_sums})"))
    )


def merge(
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    loads: Sequence[Load] = (),
    arranged: bool = False,
) -> None:
    """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
    if not table.exists:
        table.write(changes, loads=loads, arranged=arranged)
        return
    with staged(changes) as staged_df:
        affected_partitions = table.partitions_of(staged_df)
        table.write(
            merge_fn(table.read(affected_partitions), staged_df),
            affected_partitions,
            loads,
            arranged,
        )


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], loads: Sequence[Load] = ()
) -> None:
    """Insert the changes, replacing existing rows with the same keys. Idempotent."""
    merge(
        table,
        changes,
        lambda old, new: anti_join(old, new, keys).unionByName(new),
        loads,
    )


def merge_aggregates(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    load: Load,
    spread: bool = False,
) -> None:
    """Merge rows into the stored aggregates, unless the load has already been applied.

    ``agg_exprs`` must support re-aggregating their own results, as sum and max do. With few rows
    per key, map-side aggregation only wastes memory. Set ``spread`` to aggregate after the shuffle
    instead, in tasks of bounded size that also write the result.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        if not spread:
            return df.groupBy(*keys).agg(*aliased_columns(**agg_exprs))
        partitioned_df = table.arrange(df, keys, tasks_for(df))
        return (
            partitioned_df.groupBy("part", *keys)
            .agg(*aliased_columns(**agg_exprs))
            .drop("part")
        )

    def union_and_aggregate(old: DataFrame, new: DataFrame) -> DataFrame:
        return aggregate(old.unionByName(new))

    if not table.has_applied(load):
        merge(table, aggregate(rows), union_and_aggregate, [load], arranged=spread)


def append_once(table: Table, rows: DataFrame, load: Load) -> None:
    """Append rows, unless the load has already been applied."""
    if not table.has_applied(load):
        table.write(rows, loads=[load])


def replace_groups(
    table: Table, groups: DataFrame, rows: DataFrame, loads: Sequence[Load] = ()
) -> None:
    """Overwrite the given groups with ``rows``, deleting groups that have no replacement rows."""
    if not table.exists:
        table.write(rows, loads=loads)
        return
    affected_partitions = table.partitions_of(groups)
    unchanged_df = anti_join(table.read(affected_partitions), groups, groups.columns)
    table.write(unchanged_df.unionByName(rows), affected_partitions, loads)


def replace_large_groups(table: Table, groups: DataFrame, rows: DataFrame) -> None:
    """Like ``replace_groups``, for a partitioned table with very large groups.

    Counts the groups and broadcasts their keys if there are few enough. Unchanged rows then avoid
    a shuffle: they are already partitioned, so the tasks that read them also write them back.
    """
    if not table.exists or groups.count() > MOST_GROUPS_TO_BROADCAST:
        replace_groups(table, groups, rows)
        return
    affected_partitions = table.partitions_of(groups)
    existing_df = table.read(affected_partitions)
    unchanged_df = anti_join(existing_df, F.broadcast(groups), groups.columns)
    # Unchanged and new rows go to separate files. Compact with a shuffle once there are too many.
    if (
        len(existing_df.inputFiles())
        > 2 * len(affected_partitions) + existing_df.count() // ROWS_PER_TASK
    ):
        table.write(unchanged_df.unionByName(rows), affected_partitions)
    else:
        table.write(
            unchanged_df.unionByName(table.gather(rows).drop("part")),
            affected_partitions,
            arranged=True,
        )


def sync_partitions(table: Table, rows: DataFrame, loads: Sequence[Load] = ()) -> None:
    """Replace the contents of a partitioned table with ``rows``, which is evaluated twice.

    Only partitions whose old and new fingerprints differ are rewritten.
    """

    def collect_partition_fingerprints(df: DataFrame) -> set[tuple[str, int]]:
        value_cols = (f"value_{i}" for i in range(len(df.columns)))
        keyed_df = df.select(table.partition_name, "*").toDF("part", *value_cols)
        return set(compute_fingerprints(keyed_df, "part").collect())

    old = union_by_name([table.read(), rows.limit(0)])
    new = union_by_name([table.read([]), rows])
    changed_partitions = {
        name
        for name, _ in collect_partition_fingerprints(old)
        ^ collect_partition_fingerprints(new)
    }
    table.write(
        new.filter(table.partition_name.isin(*changed_partitions)),
        changed_partitions,
        loads,
    )


def recompute_groups(
    target: Table,
    source: Table,
    groups: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the given groups of ``target``, each derived from the same group in ``source``."""
    if not target.exists:
        target.write(transform_fn(source.read()))
        return
    source_df = semi_join(
        source.read(source.partitions_of(groups)), groups, groups.columns
    )
    replace_groups(target, groups, transform_fn(source_df))


def _join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other.selectExpr(*(f"`{key}` AS `other_{key}`" for key in keys))
    join_condition = " AND ".join(f"`{key}` <=> `other_{key}`" for key in keys)
    return rows.join(other_keys_df, F.expr(join_condition), how)
