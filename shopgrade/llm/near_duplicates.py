"""Near-duplicate clustering with MinHash LSH banding and sequential Bayesian verification.

Documents that share a signature band are candidate pairs. Their signatures are compared one batch
at a time, a pair is pruned as soon as its posterior rules out the threshold, and the remaining
pairs are verified on their full shingle sets (Satuluri and Parthasarathy, "Bayesian Locality
Sensitive Hashing for Fast Similarity Search", 2012).

Clustering only needs connectivity, not every edge, so a large group of duplicates has linear cost:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with one central document, its hub. If they match, it is assigned to
   that hub's cluster (the ``party`` column).
3. An oversized bucket of unlinked documents, such as one caused by a shared passage, is split by
   an exact prefix filter on the rarest shingles and the set sizes.
4. A pair of large hub clusters is pruned if the distance between the hubs rules out any edge.
5. All remaining candidate pairs in different hub clusters are checked. Buckets are split into
   tiles of bounded size for this, and pairs within a large hub cluster are never generated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.expressions import aliased_columns
from shopgrade.llm import minhash
from shopgrade.llm.frames import Store, broadcast_if_small, deduplicate_by_id, scratch
from shopgrade.llm.minhash import MinHash
from shopgrade.llm.prefix_filter import prefix_buckets
from shopgrade.operators.components import connected_components
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.workspace import materialize

BLOCK_DOCUMENTS = 256

# A document uses one block slot per this many shingles, which bounds a tile's size in bytes.
_SHINGLES_PER_SLOT = 4_096
# Smaller tiles distribute a hub's spokes more evenly, at the cost of one extra hub copy per tile.
_SPOKES_PER_TILE = 32
_ROUNDING_TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their word shingles meets the threshold.
    Text is tokenized on ASCII whitespace, with A to Z lowercased. ``component_id`` is the minimum
    id in the connected component, and the document with that id is the one kept.

    A text shorter than a shingle counts as one shingle, and long texts are never truncated. A null
    or blank text has no shingles and matches nothing. Rows with a null id are dropped, and the rest
    are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    with scratch() as store:
        sketches = store(
            docs.mapInArrow(
                partial(minhash.sketch, settings),
                "doc_id long, n_shingles long, fingerprint binary, signature binary",
            )
        )
        sketches = _with_canonical_ids(sketches, store)
        unique_sketches = sketches.filter("doc_id = original AND n_shingles > 0")
        members = store(_shared_buckets(unique_sketches, settings, store))
        candidates = store(
            members.groupBy("doc_id").agg(
                *aliased_columns(centrality="sum(bucket_size)")
            )
        )
        candidates = broadcast_if_small(candidates)
        sets = store(
            docs.join(candidates, "doc_id", "left_semi").mapInArrow(
                partial(minhash.full_sets, settings), "doc_id long, shingles binary"
            )
        )
        signatures = unique_sketches.select("doc_id", "signature").join(
            candidates, "doc_id", "left_semi"
        )
        find_edges = partial(_links, settings, store(signatures), sets)

        hub_edges = store(
            find_edges(_hub_tiles(members, candidates, block_documents, store))
        )
        members = _refine_oversized_buckets(
            _assign_hub_clusters(members, hub_edges),
            sets,
            settings,
            block_documents,
            store,
        )
        group_members, groups = _build_bucket_groups(members, block_documents, store)
        group_pairs = store(
            _find_candidate_group_pairs(groups, sets, settings.threshold, store)
        )
        cross_cluster_edges = find_edges(_group_pair_tiles(group_members, group_pairs))
        edges = hub_edges.unionByName(cross_cluster_edges).selectExpr(
            "'' AS client_id", "node", "neighbour"
        )
        components = store(
            connected_components(edges).withColumnRenamed("node", "original")
        )
        return materialize(
            sketches.join(broadcast_if_small(components), "original", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, original) AS component_id"
            )
            .withColumn("kept", F.expr("doc_id = component_id"))
        )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _with_canonical_ids(sketches: DataFrame, store: Store) -> DataFrame:
    """Add ``original``, the minimum id among documents with the same non-empty shingle set."""
    duplicate_fingerprints = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(*aliased_columns(first_id="min(doc_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    return sketches.join(
        broadcast_if_small(store(duplicate_fingerprints)), "fingerprint", "left"
    ).selectExpr(
        "doc_id", "n_shingles", "signature", "coalesce(first_id, doc_id) AS original"
    )


def _shared_buckets(sketches: DataFrame, settings: MinHash, store: Store) -> DataFrame:
    """Return one row per document and LSH band, excluding singleton buckets."""
    members = sketches.selectExpr(
        "*", f"explode(sequence(0, {settings.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substr(signature, band * {settings.rows} + 1, {settings.rows})) AS bucket",
        "band",
        "doc_id",
        f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS places",
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(*aliased_columns(bucket_size="count(*)"))
        .filter("bucket_size > 1")
    )
    return members.join(broadcast_if_small(store(shared_buckets)), "bucket")


def _hub_tiles(
    members: DataFrame, candidates: DataFrame, block: int, store: Store
) -> DataFrame:
    """Build tiles that pair each document with the most frequent hub among its buckets.

    A bucket's hub is its member with the highest centrality.
    """
    bucket_hubs = (
        members.join(candidates, "doc_id")
        .groupBy("bucket")
        .agg(*aliased_columns(hub="min_by(doc_id, struct(-centrality, doc_id))"))
    )
    spokes = store(
        members.join(broadcast_if_small(store(bucket_hubs)), "bucket")
        .groupBy("doc_id", "places")
        .agg(F.mode("hub", deterministic=True).alias("hub"))
        .filter("hub != doc_id")
    )
    block_count_expr = f"ceil(sum(places) / {min(block, _SPOKES_PER_TILE)})"
    hubs = store(spokes.groupBy("hub").agg(*aliased_columns(blocks=block_count_expr)))
    probes = hubs.selectExpr(
        "hub", "hub AS doc_id", "explode(sequence(0, blocks - 1)) AS block"
    )
    targets = spokes.join(broadcast_if_small(hubs), "hub").selectExpr(
        "hub", "doc_id", "pmod(xxhash64(doc_id), blocks) AS block"
    )
    return probes.unionByName(targets).select(
        "doc_id",
        *aliased_columns(
            tile="xxhash64(hub, block)",
            party="doc_id",
            band="0",
            probe="doc_id = hub",
            target="doc_id != hub",
        ),
    )


def _assign_hub_clusters(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Add each member's hub cluster id (``party``) and, if it matched a hub, its ``distance``."""
    assignments = hub_edges.selectExpr("node AS doc_id", "neighbour", "distance")
    return members.join(broadcast_if_small(assignments), "doc_id", "left").selectExpr(
        "* EXCEPT (neighbour)", "coalesce(neighbour, doc_id) AS party"
    )


def _refine_oversized_buckets(
    members: DataFrame, sets: DataFrame, settings: MinHash, block: int, store: Store
) -> DataFrame:
    """Replace oversized buckets with the ``prefix_buckets`` of their documents.

    Documents in a prefix bucket that is still oversized fall back to their LSH buckets. For the
    other documents, the prefix buckets cover every match among the rebucketed documents, so a
    bucket containing only those is dropped. In both cases, every linked pair that shared a bucket
    still shares one.
    """
    oversized, within_limit = _separate_oversized_buckets(members, block, store)
    if oversized is None:
        return members
    docs_to_rebucket = store(
        oversized.select("doc_id", "places", "party", "distance").distinct()
    )
    sets_to_rebucket = sets.join(
        broadcast_if_small(docs_to_rebucket), "doc_id", "left_semi"
    )
    rebucketed = prefix_buckets(sets_to_rebucket, settings.threshold, store).join(
        docs_to_rebucket, "doc_id"
    )
    still_oversized, refined = _separate_oversized_buckets(
        store(rebucketed.withColumn("band", F.lit(0))), block, store
    )
    fallback_dfs, resolved_docs = [], docs_to_rebucket
    if still_oversized is not None:
        fallback_dfs = [oversized.join(still_oversized, "doc_id", "left_semi")]
        resolved_docs = docs_to_rebucket.join(still_oversized, "doc_id", "left_anti")
    required_buckets = store(
        within_limit.join(resolved_docs, "doc_id", "left_anti")
        .select("bucket")
        .distinct()
    )
    within_limit = within_limit.join(
        broadcast_if_small(required_buckets), "bucket", "left_semi"
    )
    return store(union_by_name([within_limit, refined, *fallback_dfs]))


def _separate_oversized_buckets(
    members: DataFrame, block: int, store: Store
) -> tuple[DataFrame | None, DataFrame]:
    """Split members into those in oversized buckets (``None`` if there are none) and the rest.

    A bucket is oversized if its members outside the largest hub cluster exceed one block.
    """
    oversized_buckets = store(
        members.groupBy("bucket", "party")
        .agg(*aliased_columns(places="sum(places)"))
        .groupBy("bucket")
        .agg(*aliased_columns(others="sum(places) - max(places)"))
        .filter(f"others > {block}")
    )
    if oversized_buckets.isEmpty():
        return None, members
    oversized_buckets = broadcast_if_small(oversized_buckets)
    return tuple(
        members.join(oversized_buckets, "bucket", how)
        for how in ("left_semi", "left_anti")
    )


def _build_bucket_groups(
    members: DataFrame, block: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Split each multi-cluster bucket into groups: one per large hub cluster, one for the rest.

    Returns the members with their group id (``camp``), and the groups. A large cluster's group has
    its ``hub`` and a ``radius``, the maximum distance from a member to that hub.
    """
    clusters = store(
        members.groupBy("bucket", "bucket_size", "party")
        .agg(
            *aliased_columns(
                size="count(*)",
                places="sum(places)",
                radius="coalesce(max(distance), 0)",
            )
        )
        .filter("size < bucket_size")
        .selectExpr("*", f"if(2 * places > {block}, party, NULL) AS hub")
        .withColumn("camp", F.xxhash64("bucket", "hub"))
    )
    groups = clusters.groupBy("bucket", "camp", "hub").agg(
        *aliased_columns(blocks=f"ceil(sum(places) / {block})", radius="max(radius)")
    )
    group_lookup = broadcast_if_small(clusters.select("bucket", "party", "camp"))
    return members.join(group_lookup, ["bucket", "party"]), store(groups)


def _find_candidate_group_pairs(
    groups: DataFrame, sets: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return the pairs of groups within each bucket that may have an edge between them.

    A mixed group (null ``hub``) is also paired with itself. Pruning uses the triangle inequality:
    Jaccard distance is a metric, so members of two groups are at least as far apart as the hub
    distance minus both radii.
    """

    def with_other_prefix(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {c: f"other_{c}" for c in df.columns if c != "bucket"}
        )

    pairs = groups.join(with_other_prefix(groups), "bucket").filter(
        "camp != other_camp OR hub IS NULL"
    )
    hub_pairs = store(pairs.select("hub", "other_hub").dropna().distinct())
    if not hub_pairs.isEmpty():
        hub_sets = sets.withColumnRenamed("doc_id", "hub")
        hub_sets = store(
            hub_sets.join(broadcast_if_small(hub_pairs), "hub", "left_semi")
        )
        distance_col = F.arrow_udf(minhash.distances, "double")(
            "shingles", "other_shingles"
        ).alias("gap")
        hub_distances = (
            hub_pairs.join(hub_sets, "hub")
            .join(with_other_prefix(hub_sets), "other_hub")
            .select(*hub_pairs.columns, distance_col)
        )
        pairs = pairs.join(
            broadcast_if_small(store(hub_distances)), hub_pairs.columns, "left"
        ).filter(
            f"coalesce(gap, 0) <= radius + other_radius + {1 - threshold + _ROUNDING_TOLERANCE}D"
        )
    return pairs.select("camp", "blocks", "other_camp", "other_blocks")


def _group_pair_tiles(group_members: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Build one tile for each pair of blocks across a candidate pair of groups."""
    replicated_members = (
        group_members.join(broadcast_if_small(group_pairs), "camp")
        .selectExpr("*", "explode(sequence(0L, other_blocks - 1)) AS other_block")
        .selectExpr(
            "*",
            "xxhash64(camp, pmod(xxhash64(doc_id), blocks)) AS own",
            "xxhash64(other_camp, other_block) AS other",
        )
    )
    return replicated_members.select(
        "doc_id",
        "party",
        "band",
        *aliased_columns(
            tile="xxhash64(least(own, other), greatest(own, other))",
            probe="own <= other",
            target="own >= other",
        ),
    )


def _links(
    settings: MinHash, signatures: DataFrame, sets: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return the verified edges between hub clusters in each tile.

    Full shingle sets are joined only for candidates that pass signature screening.
    """

    def join_and_partition_by_tile(df: DataFrame, payload: DataFrame) -> DataFrame:
        joined = df.join(payload, "doc_id")
        return joined.repartition("tile").sortWithinPartitions("tile", "doc_id")

    screened_candidates = join_and_partition_by_tile(tiles, signatures).mapInArrow(
        partial(minhash.screen, settings.rows, settings.least_matches()),
        "tile long, doc_id long, party long, partners array<long>",
    )
    return join_and_partition_by_tile(screened_candidates, sets).mapInArrow(
        partial(minhash.confirm, settings.threshold),
        "node long, neighbour long, distance double",
    )
