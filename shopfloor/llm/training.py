"""Size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from shopfloor.llm.texts import text_bytes
from shopfloor.operators.joins import union_all
from shopfloor.sources.scratch import temporary_table

LABELS = (0, 1)


class Sample(NamedTuple):
    """Deterministically shuffled full texts, their labels, and label counts before sampling."""

    texts: pa.Array
    labels: np.ndarray
    totals: np.ndarray

    def prior_logit(self) -> float:
        """Return the smoothed prior log-odds of label 1."""
        return float(np.log((self.totals[1] + 1) / (self.totals[0] + 1)))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Take a stratified sample by ID hash, giving each label half of the row and byte limits.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with an unknown or null ID, or a label
    other than 0 or 1, are ignored. Duplicate rows are sampled at most once.
    """
    labelled = labels.where(col("label").isin(*LABELS)).select(
        "doc_id", col("label").cast("int")
    )
    labelled = labelled.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    labelled = labelled.withColumn("lot", xxhash64("doc_id", "label"))
    with temporary_table(labelled) as valid_labels:
        label_counts = dict(valid_labels.groupBy("label").count().collect())
        sampled_labels = union_all(
            valid_labels.where(col("label") == label)
            .orderBy("lot")
            .limit(max_rows // 2)
            for label in LABELS
        )
        texts = documents.select("doc_id", text_bytes().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        with temporary_table(texts.dropDuplicates(["lot"])) as candidates:
            selected = (
                _take_within_budget(candidates, max_bytes // 2)
                .select("lot", "label", "text")
                .toArrow()
            )
    selected = selected.sort_by("lot")
    return Sample(
        selected["text"].combine_chunks(),
        selected["label"].to_numpy(),
        np.array([label_counts.get(label, 0) for label in LABELS]),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _take_within_budget(candidates: DataFrame, bytes_per_label: int) -> DataFrame:
    """Select candidates in hash order, skipping any that exceed their label's remaining budget."""
    remaining_bytes = dict.fromkeys(LABELS, bytes_per_label)
    selected_keys = []
    for key, label, size in sorted(
        candidates.select("lot", "label", length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(key)
    keys_df = candidates.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_keys, pa.int64())})
    )
    return candidates.join(broadcast(keys_df), "lot")
