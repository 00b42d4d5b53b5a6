"""Production settings shared by the standalone jobs and the corpus pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shopfloor.llm.mixing import SourceMix, round_robin_weights

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
# Minimum classifier score for a positive prediction.
DECISION_THRESHOLD = 0.7


@dataclass(frozen=True)
class LabelConfig:
    """A column of the labels table and the fold held out when training on it."""

    column: str
    folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Return whether the row's ``doc_id`` is in the held-out evaluation fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def for_training(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training folds."""
        labels_df = read(spark, data_dir, "labels").where(~self.held_out())
        return labels_df.select("doc_id", col(self.column).alias("label"))


TOXICITY_LABEL = LabelConfig("toxic", folds=3, held_out_fold=1)
QUALITY_LABEL = LabelConfig("quality", folds=4, held_out_fold=2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(documents_df: DataFrame) -> SourceMix:
    """Build an upsampled source mix with weights assigned round-robin."""
    return SourceMix(
        documents_df,
        round_robin_weights(documents_df, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
    )
