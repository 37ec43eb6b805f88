"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents an expected number of copies. The integer part is
guaranteed. The fractional parts are rounded pairwise (Deville and Tillé, "Unequal Probability
Sampling Without Replacement Through a Splitting Method", 1998): two documents randomly transfer
mass until one has a full copy or none. Mass is weighted by document size, so each step preserves
both the documents' expected values and the source's total. The undecided document in each group
moves up a reduction tree, and only the one left at the root is rounded on its own, to the nearest
whole copy.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.expressions import aliased_columns
from shopgrade.llm.batches import mix64, rebatch_by_key
from shopgrade.llm.frames import broadcast_if_small, deduplicate_by_id, count_chunks
from shopgrade.operators.skew import with_running_total
from shopgrade.sources.workspace import materialize

FAN_IN = 256

# Units of mass per unit of size. Mass is a fixed-point integer so transfers conserve it exactly.
_FIXED_POINT_SCALE = 1 << 20


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` in words.

    Rows with a null id are dropped and the rest are deduplicated by id. A null text has size 0.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    return materialize(docs.select("doc_id", "source", word_count().alias("size")))


def cyclic_weights(doc_sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = materialize(doc_sizes.select("source").distinct()).selectExpr(
        "*", "0 AS everyone"
    )
    sort_key = "coalesce('0' || source, '1')"
    ranked = with_running_total(
        sources, ["everyone"], sort_key, f"left({sort_key}, 12)", "1"
    )
    cycle_index = (F.col("running_total") - 1) % len(cycle)
    weight = F.get(F.lit([float(w) for w in cycle]), cycle_index.cast("int"))
    return ranked.select("source", weight.alias("weight"))


def compute_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many ``copies`` to sample of each document from ``measure_documents``.

    A budget of ``total_share`` times the corpus size is split across sources by ``weight``. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed to
    the other sources. Each source ends within half a document of its target. Adds ``source_size``,
    ``target`` and ``copies``.

    Null is a valid source. A source without a positive weight gets no copies. A document of size 0
    gets only the guaranteed copies, and long documents are never split. A final residual of exactly
    half a document is rounded down. The result depends on the seed but not on partitioning, and
    empty input gives empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    targets = _compute_source_targets(doc_sizes, weights, total_share, max_copies)
    rate = "if(source_size = 0, 0, target / source_size)"
    candidates = _join_on_source(
        doc_sizes.select("doc_id", "source", "size"), targets
    ).selectExpr(
        "* EXCEPT (documents)",
        f"int(floor({rate})) AS copies",
        f"bigint(rint({rate} % 1 * size * {_FIXED_POINT_SCALE})) AS mass",
        f"xxhash64({seed}, doc_id) AS ticket",
        f"pmod(xxhash64({seed}, doc_id), ceil(documents / {fan_in})) AS node",
    )
    is_undecided = F.expr(f"mass > 0 AND mass < size * {_FIXED_POINT_SCALE}")
    num_nodes = count_chunks(targets.agg(F.max("documents")).first()[0] or 0, fan_in)
    decided = []
    while num_nodes > 1:
        sampled = materialize(_sample_tree_level(candidates))
        decided.append(sampled.filter(~is_undecided))
        candidates = sampled.filter(is_undecided).withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        num_nodes = count_chunks(num_nodes, fan_in)
    return reduce(
        DataFrame.unionByName, decided, _sample_tree_level(candidates)
    ).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"copies + int(2 * mass > size * {_FIXED_POINT_SCALE}) AS copies",
    )


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by its ``copies`` from ``compute_mix``."""
    copy_counts = materialize(mix.filter("copies > 0").select("doc_id", "copies"))
    doc_structs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return doc_structs.join(broadcast_if_small(copy_counts), "doc_id").selectExpr(
        "inline(array_repeat(row, copies))"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise size per unit weight until the budget is used up."""
    totals = doc_sizes.groupBy("source").agg(
        *aliased_columns(documents="count(*)", source_size="sum(size)")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*aliased_columns(weight="sum(weight)"))
    )
    sources = materialize(
        _join_on_source(totals, materialize(weights)).selectExpr(
            "* EXCEPT (weight)",
            "double(coalesce(weight, 0)) AS weight",
            f"source_size * {max_copies} AS most",
        )
    )
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight > F.col("most")
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_size_per_weight := (total_share * corpus_size - capped_size)
                / uncapped_weight
            )
            <= size_per_weight
        ):
            break
        size_per_weight = next_size_per_weight
    target = F.least(F.col("weight") * size_per_weight, F.col("most").cast("double"))
    return sources.select("source", "documents", "source_size", target.alias("target"))


def _join_on_source(df: DataFrame, materialized_lookup: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(
        materialized_lookup.withColumnRenamed("source", "other")
    )
    return df.join(lookup, F.expr("source <=> other"), "left").drop("other")


def _sample_tree_level(candidates: DataFrame) -> DataFrame:
    """Run pivotal sampling on one tree level, leaving at most one undecided document per node."""
    with_group_key = candidates.withColumn(
        "arena", F.xxhash64(F.isnull("source"), "source", "node")
    )
    ordered = with_group_key.repartition("arena").sortWithinPartitions(
        "arena", "ticket", "doc_id"
    )
    return ordered.mapInArrow(_pivotal_sample_batches, ordered.schema).drop("arena")


def _pivotal_sample_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "arena"):
        group_keys = batch["arena"].to_numpy()
        doc_hashes = batch["ticket"].to_numpy().view(np.uint64)
        mass = batch["mass"].to_numpy().copy()
        capacity = batch["size"].to_numpy() * _FIXED_POINT_SCALE
        while True:
            undecided = np.flatnonzero((mass > 0) & (mass < capacity))
            rank_in_group = np.arange(len(undecided)) - np.searchsorted(
                group_keys[undecided], group_keys[undecided]
            )
            second_in_pair = np.flatnonzero(rank_in_group % 2)
            if not len(second_in_pair):
                break
            a = undecided[second_in_pair - 1]
            b = undecided[second_in_pair]
            pair_mass = mass[a] + mass[b]
            high = np.minimum(pair_mass, capacity[a])
            low = np.maximum(pair_mass - capacity[b], 0)
            uniform_draw = (mix64(doc_hashes[a] * 3 + doc_hashes[b]) >> 11) / 2.0**53
            mass[a] = np.where(uniform_draw * (high - low) < mass[a] - low, high, low)
            mass[b] = pair_mass - mass[a]
        mass_index = batch.schema.get_field_index("mass")
        yield batch.set_column(
            mass_index, batch.schema.field(mass_index), pa.array(mass)
        )
