"""Score documents with a stupid-backoff n-gram model trained on a whole corpus.

A word's score is the relative frequency of the longest n-gram ending in it that occurs in the
corpus, times a fixed penalty per backoff step (Brants et al., "Large Language Models in Machine
Translation", 2007). Documents are exploded into n-grams, which are joined to a hash-partitioned
count table, and word scores are summed per document. The join runs in passes, one hash range at a
time, to bound shuffle disk usage.

Texts are tokenized once, during the scan, and are never shuffled. Nothing is broadcast, and no
count that can affect a score is pruned.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.llm import ngram_blocks
from shopgrade.llm.frames import (
    frugal_disk,
    deduplicate_by_id,
    count_chunks,
    scratch,
    shuffle_partitions,
)
from shopgrade.llm.ngram_counts import BundleJoin, CountJoin
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.workspace import materialize, staged_in_buckets

BLOCK_BYTES = 4 << 20
PASSES = 6
# Bytes of input text per partition of the n-gram count table.
PARTITION_BYTES = 2 << 20
# Starting a Python task costs about as much as joining one partition, so each task handles several.
PARTITIONS_PER_TASK = 4
# Inputs that would exceed this partition count use more passes instead.
MAX_PARTITIONS = 100_000


def backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    passes: int = PASSES,
    plan: type[CountJoin] = BundleJoin,
) -> DataFrame:
    """Score each document with a stupid-backoff n-gram model.

    The output columns are ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and
    ``perplexity``.

    Counts come from all of ``training_docs``. If it is omitted, they come from all *other*
    documents (leave-one-out), since a text would otherwise match all its own n-grams. Words are
    split on ASCII whitespace, with A to Z lowercased. The first words of a text use the available
    context without penalty. An out-of-vocabulary word gets one extra penalty and a count of 1.

    A null or blank text has no words, score 0 and a null perplexity. Rows with a null id are
    dropped and the rest are deduplicated by id. Other columns are ignored, and empty input produces
    empty output. Memory usage scales with ``block_bytes`` or the longest text, whichever is larger.
    More ``passes`` need less shuffle space. Neither setting nor the join ``plan`` affects results.
    """
    texts = _prepare_texts(docs, counted=training_docs is None, scored=True)
    if training_docs is not None:
        texts = texts.union(_prepare_texts(training_docs, counted=True, scored=False))

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(passes, count_chunks(total_bytes, PARTITION_BYTES * MAX_PARTITIONS))
    partitions = max(
        count_chunks(total_bytes, PARTITION_BYTES * passes), shuffle_partitions(docs)
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks = max(count_chunks(partitions, PARTITIONS_PER_TASK), min(partitions, cores))
    join = plan(partitions, tasks)
    # In leave-one-out scoring, an n-gram seen only once cannot occur in another document.
    min_count = 2 if training_docs is None else 1

    tokenized = texts.mapInArrow(
        partial(ngram_blocks.split, order, block_bytes), ngram_blocks.BLOCK_SCHEMA
    )
    blocks_with_id = tokenized.withColumn("block", F.monotonically_increasing_id())
    with (
        frugal_disk(docs.sparkSession),
        staged_in_buckets(blocks_with_id, tasks, ["block"]) as blocks,
        scratch() as store,
    ):
        ngrams_by_pass = (
            blocks.mapInArrow(
                partial(ngram_blocks.explode, join, pass_index, passes), join.columns
            )
            for pass_index in range(passes)
        )
        matches = union_by_name(
            store(join.joined(ngrams, min_count)) for ngrams in ngrams_by_pass
        )
        word_count = (
            blocks.selectExpr("inline(documents)")
            .filter("counted")
            .agg(F.sum("n_words"))
        )
        score_block = partial(
            ngram_blocks.score, join, order, penalty, word_count.first()[0] or 0
        )
        scores = (
            blocks.drop("spellings", "word_lengths")
            .groupBy("block")
            .cogroup(matches.repartition(tasks, "block").groupBy("block"))
            .applyInArrow(
                lambda block, totals: score_block(block, totals),
                "doc_id long, n_words long, n_backoffs long, log10_score double",
            )
        )
        perplexity = F.expr("pow(10, -try_divide(log10_score, n_words))")
        return materialize(scores.withColumn("perplexity", perplexity))


def _prepare_texts(docs: DataFrame, counted: bool, scored: bool) -> DataFrame:
    texts = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts.withColumns({"counted": F.lit(counted), "scored": F.lit(scored)})
