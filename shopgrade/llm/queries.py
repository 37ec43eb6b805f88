"""Queries that run each operator on a full input table with its production parameters."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrade.llm import language, mixing, search, sharding, vector_codes
from shopgrade.llm.backoff import backoff_scores
from shopgrade.llm.decontamination import measure_contamination
from shopgrade.llm.frames import broadcast_if_small
from shopgrade.llm.minhash import MinHash
from shopgrade.llm.near_duplicates import cluster_near_duplicates
from shopgrade.llm.quality import score_quality
from shopgrade.llm.style_tree import extract_main_text
from shopgrade.sources.workspace import materialize, create_scratch_folder

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
SHARDS = 40


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vectors = search.quantize_vectors(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", 64
    )
    return search.top_k(vectors.filter("id % 20 = 0"), vectors, 20).withColumnRenamed(
        "id", "vec_id"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of good quality."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_quality(docs, labels)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "text",
        "lang",
        "coalesce(crc32(string(doc_id)) % 5 = 0, true) AS held_out",
    )
    model = language.fit_languages(docs.filter("NOT held_out"))
    predictions = docs.select(
        "doc_id", "held_out", language.identify_language(model).alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def mix_decisions(docs: DataFrame) -> DataFrame:
    """Compute each document's copy count for a data mix of 1.5 times the corpus word count."""
    sizes = mixing.measure_documents(docs)
    weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
    return mixing.compute_mix(sizes, weights, MIX_SHARE, MAX_COPIES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    return mix_decisions(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into shard files and return each one's location and checksum as written.

    A null text has a null checksum.
    """
    sharded = sharding.shuffle_into_shards(
        read_table(spark, folder, "documents"), SHARDS
    )
    return sharding.write_shards(
        sharded, f"{create_scratch_folder(spark)}/shards"
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff_scores(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product-quantize each embedding to four bytes and report the error per vector and label."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = vector_codes.integer_vectors(
        embeddings, "vec_id", "embedding", 1024, ["label"]
    )
    codebooks = vector_codes.fit_codebooks(vectors, parts=4, entries=256, rounds=4)
    codes = materialize(vector_codes.encode(vectors, codebooks))
    label_errors = codes.groupBy(codes.label.alias("summed")).agg(
        F.try_sum("error").alias("label_error")
    )
    serialized_codebooks = ",".join(map(str, codebooks.ravel()))
    return codes.join(
        broadcast_if_small(materialize(label_errors)), F.expr("label <=> summed")
    ).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
