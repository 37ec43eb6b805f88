"""Merkle manifests for datasets: one root digest and an inclusion proof for each row.

Each group of rows, such as a language, has its own tree, whose root is the group's *subroot*. The
subroots are the leaves of a top-level tree. Each level is computed with one window over blocks of
consecutive nodes: ``lag`` and ``lead`` at fixed offsets fetch a node's siblings, masked by its slot
and the length of its run, and the first child of each run computes the parent hash. Proofs are then
propagated from parents to children. Texts are read once and never shuffled, and no single task has
to hold an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.expressions import aliased_columns
from shopgrade.llm.frames import Store, broadcast_if_small, count_chunks, scratch
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8

_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the hex SHA-256 of ``fields``, each encoded as ``<bytes>:<value>`` (``-`` if null)."""
    values = ((F.col(f) if isinstance(f, str) else f).cast("string") for f in fields)
    length_prefixed = (
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def build_manifest(
    df: DataFrame,
    fields: Sequence[Column | str] = FIELDS,
    group_col: str = "lang",
    key_col: str = "doc_id",
    passthrough_cols: Sequence[Column | str] = (),
    fanout: int = FANOUT,
) -> DataFrame:
    """Return each row's key, ``passthrough_cols``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by key within each group. Until one node remains, each run of ``fanout`` nodes
    (the last may be shorter, even a single node) is replaced by the SHA-256 of its hex digests.
    Subroots are sorted bytewise by group name. The proof has one step per level up to the root,
    holding the siblings ``before`` and ``after`` the row's ancestor.

    Every row is a leaf, including duplicates, and texts are hashed in full regardless of length.
    Null groups and keys sort first, and ties on the key are broken by leaf digest. Other columns
    are ignored, and empty input gives empty output.
    """
    leaves = _build_leaves(
        df,
        fields,
        group_col,
        key_col,
        F.struct(key_col, *passthrough_cols).alias("entry"),
    )
    with scratch() as store:
        levels = _build_levels(leaves, fanout, store)
        top_levels = _build_top_tree(levels, fanout, store)
        root = _get_tree_roots(top_levels).selectExpr(
            "tree", "height", "digest AS root", f"{_EMPTY_PROOF} AS proof"
        )
        subroot_proofs = _propagate_to_leaves(root, top_levels).selectExpr(
            "key AS tree", "height", "digest AS subroot", "root", "proof"
        )
        leaf_proofs = _propagate_to_leaves(store(subroot_proofs), levels)
        return materialize(
            leaf_proofs.selectExpr(
                "entry.*", "digest AS leaf", "subroot", "root", "proof"
            )
        )


def compute_roots(
    df: DataFrame,
    fields: Sequence[Column | str] = FIELDS,
    group_col: str = "lang",
    key_col: str = "doc_id",
    fanout: int = FANOUT,
) -> DataFrame:
    """Compute each group's ``subroot`` and ``root`` as in ``build_manifest``, skipping the proofs.

    A proof shows that a row is included, but only the root shows that a copy of a dataset is
    complete. The subroots identify which ``group``, returned as a string, differs.
    """
    with scratch() as store:
        levels = _build_levels(
            _build_leaves(df, fields, group_col, key_col), fanout, store
        )
        root = (
            _get_tree_roots(_build_top_tree(levels, fanout, store))
            .select("digest")
            .scalar()
        )
        subroot_cols = aliased_columns(
            group="if(tree = '', NULL, substr(tree, 2))", subroot="digest"
        )
        return materialize(
            _get_tree_roots(levels).select(*subroot_cols, root.alias("root"))
        )


def diff_against_manifest(
    manifest: DataFrame,
    df: DataFrame,
    trusted_root: str,
    fields: Sequence[Column | str] = FIELDS,
    key_col: str = "doc_id",
) -> DataFrame:
    """Count the ``changed``, ``added`` and ``missing`` rows for each ``key`` that differs.

    Only manifest entries that verify against ``trusted_root`` are used, so a row forged along with
    its entry is reported as added. Duplicate rows are matched one to one, and null is a valid key.
    Only digests are shuffled, after map-side aggregation. Identical data gives an empty result.
    """
    verified = verify(manifest.withColumn("root", F.lit(trusted_root)), "leaf").filter(
        "verified"
    )
    expected = verified.select(key_col, "leaf", F.lit(-1))
    actual = df.select(key_col, leaf_digest(fields), F.lit(1))
    return (
        expected.union(actual)
        .toDF("key", "leaf", "surplus")
        .groupBy("key", "leaf")
        .agg(*aliased_columns(surplus="sum(surplus)"))
        .filter("surplus != 0")
        .groupBy("key")
        .agg(
            *aliased_columns(
                came="sum(greatest(surplus, 0))", went="sum(greatest(-surplus, 0))"
            )
        )
        .selectExpr("*", "least(came, went) AS changed")
        .selectExpr(
            "key", "changed", "came - changed AS added", "went - changed AS missing"
        )
    )


def verify(manifest: DataFrame, leaf: Column | str) -> DataFrame:
    """Verify manifest entries against the ``leaf_digest`` of their corresponding rows.

    Adds ``folded_root``, the root recomputed from the digest and the entry's proof, and
    ``verified``, whether it matches the entry's root. Each entry is checked independently. A null
    digest fails verification.

    A proof with non-hex siblings also fails. Otherwise its first step could be a genuine row split
    in two, which would validate any forged row whose digest appears in that row's text.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step.before, node, step.after), 256)

    recomputed = manifest.withColumn(
        "folded_root", F.aggregate("proof", leaf, hash_parent)
    )
    all_hex = "forall(proof, step -> (step.before || step.after) RLIKE '^[0-9a-f]*+$')"
    return recomputed.withColumn(
        "verified", F.expr(f"(folded_root = root AND {all_hex}) IS TRUE")
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's siblings, concatenated leaf to root and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def _build_leaves(
    df: DataFrame,
    fields: Sequence[Column | str],
    group_col: str,
    key_col: str,
    *passthrough_cols: Column,
) -> DataFrame:
    return df.select(
        F.coalesce(
            F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")
        ).alias("tree"),
        F.col(key_col).alias("key"),
        leaf_digest(fields).alias("digest"),
        *passthrough_cols,
    )


def _build_top_tree(
    levels: Sequence[DataFrame], fanout: int, store: Store
) -> list[DataFrame]:
    """Build the levels of the top-level tree, whose leaves are the group subroots."""
    subroots = _get_tree_roots(levels).selectExpr(
        "'' AS tree", "tree AS key", "digest", "height"
    )
    return _build_levels(subroots, fanout, store)


def _build_levels(leaves: DataFrame, fanout: int, store: Store) -> list[DataFrame]:
    """Build all trees bottom-up as levels of nodes with their siblings. Shorter trees end early."""
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    nodes, max_width = _index_leaves(store(leaves), store)
    levels = [_with_siblings(nodes, fanout)]
    while max_width > 1:
        first_children = levels[-1].filter("slot = 0 AND width > 1")
        parents = first_children.selectExpr(
            "tree",
            "run AS index",
            f"(width + {fanout - 1}) div {fanout} AS width",
            "sha2(digest || after, 256) AS digest",
        )
        levels.append(_with_siblings(store(parents), fanout))
        max_width = count_chunks(max_width, fanout)
    return levels


def _index_leaves(leaves: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Add each leaf's ``index`` in its tree and the tree's ``width``; also return the max width.

    Range partitions are sorted and counted independently, then offset by the preceding counts.
    """
    sort_cols = ["tree", "key", "digest", "copy"]
    sorted_leaves = store(
        leaves.withColumn(
            "copy", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "*",
            *aliased_columns(
                stretch="spark_partition_id()", place="monotonically_increasing_id()"
            ),
        )
        .drop("copy")
    )
    partition_offsets = store(
        sorted_leaves.groupBy("tree", "stretch")
        .agg(*aliased_columns(start="min(place)", size="count(*)"))
        .selectExpr(
            "tree",
            "stretch",
            "sum(size) OVER (PARTITION BY tree ORDER BY stretch) - size - start AS shift",
            "sum(size) OVER (PARTITION BY tree) AS width",
        )
    )
    indexed_leaves = sorted_leaves.join(
        broadcast_if_small(partition_offsets), ["tree", "stretch"]
    ).selectExpr("* EXCEPT (stretch, place, shift)", "place + shift AS index")
    return indexed_leaves, partition_offsets.agg(F.max("width")).first()[0] or 0


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's ``run``, its ``slot`` in it, and the digests ``before`` and ``after`` it."""
    window = f"OVER (PARTITION BY tree, run div {fanout} ORDER BY index)"
    run_length = f"least({fanout}, width - run * {fanout})"
    before = (
        f"if({k} <= slot, lag(digest, {k}) {window}, '')"
        for k in range(fanout - 1, 0, -1)
    )
    after = (
        f"if(slot + {k} < {run_length}, lead(digest, {k}) {window}, '')"
        for k in range(1, fanout)
    )
    with_slots = nodes.select(
        "*", *aliased_columns(run=f"index div {fanout}", slot=f"index % {fanout}")
    )
    return with_slots.select(
        "*", *aliased_columns(before=" || ".join(before), after=" || ".join(after))
    )


def _get_tree_roots(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the root node and ``height`` of each tree."""
    return union_by_name(
        level.filter("width = 1").selectExpr("tree", "digest", f"{height} AS height")
        for height, level in enumerate(levels)
    )


def _propagate_to_leaves(roots: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Propagate each root's columns down to its leaves, adding one proof step per level."""
    inherited_cols = roots.drop("height").columns
    extended_proof = F.expr(
        "if(width = 1, proof, array_prepend(proof, struct(before, after)))"
    )
    parents = []
    for height, level in reversed(list(enumerate(levels))):
        roots_at_height = roots.filter(f"height = {height}").selectExpr(
            *inherited_cols, "0L AS run"
        )
        all_parents = union_by_name([roots_at_height, *parents])
        nodes = level.join(all_parents.hint("merge"), ["tree", "run"]).withColumn(
            "proof", extended_proof
        )
        parents = [nodes.selectExpr(*inherited_cols, "index AS run")]
    return nodes
