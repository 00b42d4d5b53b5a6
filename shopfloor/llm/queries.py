"""Jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha1

from shopfloor.llm import (
    archive,
    cross_entropy,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    recipe,
    sharding,
    toxicity,
    vector_dedup,
)
from shopfloor.llm.recipe import read
from shopfloor.llm.texts import text_bytes
from shopfloor.sources.scratch import new_folder


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return recipe.source_mix(read(spark, data_dir, "documents")).allotments()


def archive_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, then read them back and return per-record metadata."""
    target = target or new_folder(spark, "archive", until_exit=True)
    archive.archive_pages(read(spark, data_dir, "pages"), target)
    return archive.read_pages(spark, target).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    documents_df = read(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        documents_df, shingle_words=3, threshold=0.85
    )


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label that have a cosine similarity of at least 0.98."""
    return vector_dedup.find_similar_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.98
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and score every document."""
    documents_df = read(spark, data_dir, "documents")
    model = toxicity.train(
        documents_df, recipe.TOXICITY_LABEL.for_training(spark, data_dir)
    )
    return _predictions(documents_df, model.score(), recipe.TOXICITY_LABEL)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and score every document."""
    documents_df = read(spark, data_dir, "documents")
    model = quality.train(
        documents_df, recipe.QUALITY_LABEL.for_training(spark, data_dir)
    )
    return _predictions(documents_df, model.score(), recipe.QUALITY_LABEL)


def score_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    high_quality_df = recipe.QUALITY_LABEL.for_training(spark, data_dir).where(
        "label = 1"
    )
    return cross_entropy.score_documents(
        read(spark, data_dir, "documents"), high_quality_df
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store documents as token sequences of power-of-two lengths and return their metadata."""
    return packing.pack_documents(read(spark, data_dir, "documents"), target).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's position after a uniform shuffle into shards of equal row count."""
    documents_df = read(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(documents_df, shards).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _predictions(
    documents_df: DataFrame, score: Column, label_config: recipe.LabelConfig
) -> DataFrame:
    scored_df = documents_df.select(
        "doc_id", label_config.held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= recipe.DECISION_THRESHOLD).cast("int")
    )
