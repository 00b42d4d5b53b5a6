"""Corpus pipeline: toxicity filtering, exact and near deduplication, source mixing and packing.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the
cluster's shared directory, so losing an executor never recomputes an earlier stage. Every stage
except the last preserves its input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shopfloor.llm import exact_dedup, near_dedup, packing, recipe, toxicity
from shopfloor.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null and blank text."""
    model = toxicity.train(docs, recipe.TOXICITY_LABEL.for_training(spark, sf_dir))
    return docs.where(model.score() < recipe.DECISION_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts are kept."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Blank texts are dropped.

    Upsampled documents keep their ids. One text per source may be truncated to fit the budget.
    """
    mixed = recipe.source_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    truncated_length = when(length < col("n_chars"), length)
    return mixed.withColumn("n_chars", coalesce(truncated_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token sequences with power-of-two lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token sequences."""
    docs = recipe.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    # The last stage materializes its own output.
    return STAGES[-1][1](spark, docs, sf_dir)
