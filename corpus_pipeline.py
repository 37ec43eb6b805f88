"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's output and is materialized to shared storage before the
next stage reads it. Its input is then released, so at most two copies of the corpus exist.

Every stage except the last preserves its input columns, regardless of their names. Texts are
evaluated and passed on without truncation. The first stage drops null texts and texts with no
letters. The second drops rows with a null id and deduplicates by id. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.llm.decontamination import drop_contaminated
from shopgrade.llm.frames import Store, relay
from shopgrade.llm.language import drop_unidentified, fit_languages
from shopgrade.llm.mixing import replicate_documents
from shopgrade.llm.near_duplicates import drop_near_duplicates
from shopgrade.llm.queries import SHARDS, mix_decisions, read_table
from shopgrade.llm.sharding import shuffle_into_shards, write_shards
from shopgrade.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus's labels and drop documents it cannot identify."""
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return replicate_documents(docs, mix_decisions(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows and add the ``shard`` and ``slot`` columns."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    with relay() as store:
        return materialize(_apply_all_stages(spark, sf_dir, store))


def write(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like ``run``, but write the result to a new directory, with one subdirectory per shard."""
    with relay() as store:
        write_shards(_apply_all_stages(spark, sf_dir, store), output_dir)


def _apply_all_stages(spark: SparkSession, sf_dir: str, store: Store) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
