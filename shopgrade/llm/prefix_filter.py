"""Exact prefix filtering for a similarity join: find the sets that can meet a Jaccard threshold.

Each set's shingles are ordered by ascending document frequency. The overlap of two sets is bounded
by the shorter suffix starting at their first common shingle (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Each shingle of a set therefore has a ``reach``: the
maximum size of a matching set for which it can be the first common shingle. A passage quoted by
many documents sorts last in all of them, where that bound is too low to pair documents unless
they contain little else.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from shopgrade.functions.expressions import aliased_columns
from shopgrade.llm import minhash
from shopgrade.llm.frames import Store, look_up


def prefix_buckets(sets: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Bucket materialized ``full_sets`` so that every pair meeting the threshold shares a bucket.

    Returns ``doc_id``, ``bucket`` and ``bucket_size``. Shingles that group the same documents are
    merged into one bucket.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def join_shared_shingle_stats(df: DataFrame, **aggregations: str) -> DataFrame:
        stats = df.groupBy("shingle").agg(
            *aliased_columns(holders="count(*)", **aggregations)
        )
        return look_up(df, store(stats.filter("holders > 1")), "shingle", "doc_id")

    shingles = sets.mapInArrow(
        minhash.exploded_sets, "doc_id long, size long, shingle long"
    )
    suffix_length_expr = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, shingle DESC)"
    )
    prefixes = store(
        join_shared_shingle_stats(shingles)
        .selectExpr("*", f"bigint({suffix_length_expr}) AS remaining")
        .filter(f"{denominator} * remaining >= {numerator} * size")
        .selectExpr(
            *shingles.columns,
            f"remaining * {denominator + numerator} div {numerator} - size AS reach",
        )
    )
    candidates = store(
        join_shared_shingle_stats(prefixes, shortest="min(size)", furthest="max(reach)")
        .filter("reach >= shortest AND size <= furthest")
        .select("doc_id", "shingle")
    )
    buckets = join_shared_shingle_stats(candidates, bucket="bit_xor(xxhash64(doc_id))")
    return buckets.selectExpr("doc_id", "bucket", "holders AS bucket_size").distinct()
