"""A toxicity classifier: a bidirectional GRU with attention pooling over words and characters.

The network reads a text in overlapping windows, and the text is as toxic as its worst window, so
one bad sentence in a long page counts in full. Labels belong to whole documents; training therefore
also looks at all windows of a document and learns from the one that scores highest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shopfloor.llm.arrays import lengths_to_offsets, segment_ids, mix64, concat_ranges
from shopfloor.llm.lexicon import (
    EMBEDDING_SIZE,
    Embedding,
    EmbeddingLookup,
    WordFeatures,
    count_features,
)
from shopfloor.llm.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    initial_weights,
    clip_spectral_norm,
)
from shopfloor.llm.shingles import hashed_sets
from shopfloor.llm.texts import Words, limit_arrow_batch_size, text_bytes, text_chunks
from shopfloor.llm.training import LABELS, Sample, labelled_sample, sigmoid

MAX_SAMPLE_ROWS = 4000
MAX_SAMPLE_BYTES = 12 << 20
WINDOW_WORDS = 32
WINDOW_STRIDE = 24
HIDDEN_UNITS = 12
TRAINING_STEPS = 200

_BATCH_DOCUMENTS = 24
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.01
_WINDOWS_PER_BATCH = 512
_SCORING_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of words and of character n-grams, and the network's weights: 1.5 MB at most."""

    words: Embedding
    grams: Embedding
    weights: Weights

    def score(self, column: str = "text") -> Column:
        """How likely the whole text is toxic, from 0 to 1. Null and wordless texts score 0."""

        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(texts))

        limit_arrow_batch_size(SparkSession.active())
        return arrow_udf(probability, "double")(text_bytes(column))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """The scores of non-null texts that are at hand."""
        worst = np.full(len(texts), -np.inf)
        for chunk in text_chunks(texts, _SCORING_BYTES):
            lookup = EmbeddingLookup(
                WordFeatures.of(texts[chunk]), self.words, self.grams
            )
            numbers, owners = sliding_windows(lookup.numbers, lookup.per_text)
            np.maximum.at(worst[chunk], owners, self._logits(lookup.vectors(), numbers))
        return sigmoid(worst)

    def _logits(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        logits = np.empty(numbers.shape[1])
        for first in range(0, len(logits), _WINDOWS_PER_BATCH):
            some = slice(first, first + _WINDOWS_PER_BATCH)
            logits[some] = self._run(vectors, numbers[:, some]).logits
        return logits

    def _run(self, vectors: np.ndarray, numbers: np.ndarray) -> ForwardPass:
        inputs = np.ascontiguousarray(vectors[numbers].swapaxes(1, 2))
        return ForwardPass(self.weights, inputs, numbers >= 0)

    def learn(
        self, texts: pa.Array, labels: np.ndarray, optimiser: Adam, pace: float
    ) -> None:
        """One step down the cross-entropy of each text's highest-scoring window."""
        lookup = EmbeddingLookup(WordFeatures.of(texts), self.words, self.grams)
        vectors = lookup.vectors()
        numbers, owners = sliding_windows(lookup.numbers, lookup.per_text)
        ranked = np.lexsort((self._logits(vectors, numbers), owners))
        worst = numbers[:, ranked[np.cumsum(np.bincount(owners)) - 1]]

        run = self._run(vectors, worst)
        d_logits = (sigmoid(run.logits) - labels) / len(labels)
        d_weights, d_inputs = run.gradients(d_logits.astype(np.float32))
        optimiser.step(d_weights, _LEARNING_RATE * pace)
        clip_spectral_norm(self.weights)
        d_vectors = d_inputs.swapaxes(1, 2).reshape(worst.size, -1)
        lookup.descend(
            worst.ravel(),
            vectors[worst.ravel()],
            d_vectors * _EMBEDDING_LEARNING_RATE * pace,
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents with ``max_bytes`` of text in all.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for toxic. Both labels weigh the same.
    Unless both occur on texts with words, every text gets the smoothed share of toxic ones.
    """
    return train_on_sample(
        labelled_sample(documents, labels, max_rows, max_bytes), seed
    )


def train_on_sample(sample: Sample, seed: int = 0) -> ToxicityModel:
    """Learn from texts that are already drawn."""
    generator = np.random.default_rng(seed)
    novelty = _dedup_weights(sample)
    embeddings = (Embedding(*counted) for counted in count_features(sample, novelty))
    model = ToxicityModel(
        *embeddings, initial_weights(2 * EMBEDDING_SIZE, HIDDEN_UNITS, generator)
    )
    per_label = np.bincount(sample.labels, novelty, len(LABELS))
    if not per_label.all():
        model.weights["output"][:], model.weights["bias"][:] = 0, sample.prior_logit()
        return model

    chances = novelty / per_label[sample.labels] / len(LABELS)
    optimiser = Adam(model.weights)
    for step in range(TRAINING_STEPS):
        batch = generator.choice(len(chances), _BATCH_DOCUMENTS, p=chances)
        pace = min(1, 2 * (1 - step / TRAINING_STEPS))
        model.learn(sample.texts.take(batch), sample.labels[batch], optimiser, pace)
    return model


def sliding_windows(
    numbers: np.ndarray, per_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all windows, by step and window, and the text that each window is from.

    A text's last window ends with its last word. A text shorter than a window is padded by -1.
    """
    last_start = np.maximum(per_text - WINDOW_WORDS, 0)
    counts = np.where(per_text > 0, -(-last_start // WINDOW_STRIDE) + 1, 0)
    owners = segment_ids(counts)
    starts = np.minimum(concat_ranges(0, counts) * WINDOW_STRIDE, last_start[owners])
    places = starts + np.arange(WINDOW_WORDS)[:, None]
    found = numbers.take(lengths_to_offsets(per_text)[owners] + places, mode="clip")
    return np.where(places < per_text[owners], found, -1), owners


def _dedup_weights(sample: Sample, signatures: int = 5) -> np.ndarray:
    """A weight per text such that near copies together count as one, and wordless texts as none.

    Otherwise every rare word of a toxic text that was copied would look toxic.
    """
    lowest = np.full((signatures, len(sample.texts)), np.iinfo(np.uint64).max)
    has_words = np.zeros(len(sample.texts), bool)
    for chunk in text_chunks(sample.texts):
        shingles, sizes = hashed_sets(
            Words.of(sample.texts[chunk], drop_punctuation=True), 3
        )
        has_words[chunk] = sizes > 0
        for signature in lowest:
            shingles = mix64(shingles)
            np.minimum.at(signature[chunk], segment_ids(sizes), shingles)
    tallies = (
        np.unique(signature, return_inverse=True, return_counts=True)
        for signature in lowest
    )
    return has_words / np.median(
        [counts[numbers] for _, numbers, counts in tallies], axis=0
    )
