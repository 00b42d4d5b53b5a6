"""Compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on high-quality texts and another of the same size on low-quality texts.
A text's *margin* is the difference between its two compressed sizes per input byte, and logistic
calibration maps it to a probability. Texts are compressed in short passages because, on a long
text, the compressor's own history quickly outweighs the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shopfloor.llm.texts import limit_arrow_batch_size, text_bytes
from shopfloor.llm.training import LABELS, labelled_sample, sigmoid

MAX_SAMPLE_ROWS = 6000
MAX_SAMPLE_BYTES = 16 << 20
# Small dictionaries capture a class's common patterns; large ones also memorise its passages.
DICTIONARY_BYTES = 4096
PASSAGE_BYTES = 1024

_COMPRESSION_LEVEL = 3
_FOLDS = 4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """The (low-quality, high-quality) dictionaries and the logistic calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    intercept: float
    slope: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is high quality.

        Null and empty texts have a margin of 0.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = _compression_margins(texts.to_pylist(), self.dictionaries)
            return pa.array(sigmoid(self.intercept + self.slope * margins))

        limit_arrow_batch_size(SparkSession.active())
        return arrow_udf(predict_proba, "double")(text_bytes(column))


def train(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents totalling at most ``max_bytes`` of text.

    ``labels_df`` has ``doc_id`` and ``label`` (1 for high quality). Calibration is fitted on
    out-of-fold margins, weighted to match the true class distribution. If either class is
    missing, the model scores every text with the smoothed positive-class prior.
    """
    sample = labelled_sample(documents_df, labels_df, max_rows, max_bytes)
    class_counts = np.bincount(sample.labels, minlength=len(LABELS))
    if not class_counts.all():
        return QualityModel((b"", b""), sample.prior_logit(), 0.0)
    texts = sample.texts.to_numpy(zero_copy_only=False)
    margins = np.zeros(len(texts))
    for fold in range(_FOLDS):
        held_out = np.arange(len(texts)) % _FOLDS == fold
        margins[held_out] = _compression_margins(
            texts[held_out],
            _train_dictionaries(texts[~held_out], sample.labels[~held_out]),
        )
    weights = (sample.totals / class_counts)[sample.labels]
    return QualityModel(
        _train_dictionaries(texts, sample.labels),
        *calibrate(margins, sample.labels, weights),
    )


def calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of a logistic fit to smoothed labels (Platt scaling)."""
    counts = np.bincount(labels, minlength=len(LABELS))
    targets = np.where(
        labels == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2)
    )
    inputs = np.column_stack((np.ones(len(margins)), margins))

    def log_loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs
        step = np.linalg.pinv(hessian) @ inputs.T @ (weights * (targets - probs))
        coefs = min(
            (coefs + step * step_size for step_size in (1, 1 / 4, 1 / 16, 0)),
            key=log_loss,
        )
    return float(coefs[0]), float(coefs[1])


def _split_passages(text: bytes) -> Iterator[bytes]:
    """Split the full text into passages of nearly equal length."""
    count = -(-len(text) // PASSAGE_BYTES)
    return (
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    )


def _train_dictionaries(texts: np.ndarray, labels: np.ndarray) -> tuple[bytes, bytes]:
    return _train_dictionary(texts[labels == 0]), _train_dictionary(texts[labels == 1])


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    passages = [passage for text in texts for passage in _split_passages(text)]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, passages, k=64, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # With too little text to train on, fall back to a raw-content dictionary.
        return b"".join(passages)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _compression_margins(
    texts: Sequence[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return the bytes the high-quality dictionary saves over the other one, per input byte."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    bytes_saved = [
        sum(
            len(compress_bad(passage)) - len(compress_good(passage))
            for passage in _split_passages(text)
        )
        for text in texts
    ]
    return np.array(bytes_saved) / np.maximum([len(text) for text in texts], 1)
