"""The toxicity network's input layer: word and character n-gram embeddings.

The n-grams let an out-of-vocabulary word share features with its stem. One dimension of each
embedding is initialized from the feature's log-odds ratio for the label, which lets the network
learn from a few hundred documents in which only a few words are informative.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopfloor.llm.arrays import lengths_to_offsets, segment_ids, mix64, concat_ranges
from shopfloor.llm.texts import Words, text_chunks
from shopfloor.llm.training import LABELS, Sample

NGRAM_BYTES = (4, 6, 8)
EMBEDDING_SIZE = 6
MAX_FEATURES = 4096
# A log-likelihood ratio rarely reached by chance, even among a million features.
SIGNIFICANCE_THRESHOLD = 11.0

_HASH_SLOTS = 1 << 18
_BOUNDARY_MARKER = ord(" ")

FeatureCounts = tuple[np.ndarray, np.ndarray]


class WordFeatures(NamedTuple):
    """The distinct words in a batch of texts, their n-grams, and the word id of each token."""

    hashes: np.ndarray
    grams: np.ndarray
    gram_words: np.ndarray
    numbers: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordFeatures:
        words = Words.of(texts, drop_punctuation=True)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[word_ids] = np.arange(len(word_ids))
        ngrams = _grams(words.data, words.starts[positions], words.lengths[positions])
        return cls(encoded.dictionary.to_numpy(), *ngrams, word_ids, words.per_text)


class Embedding:
    """A bounded embedding table keyed by 64-bit feature hash. Unknown features have no vector."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        """Select the features whose ``counts`` differ most significantly between labels 0 and 1."""
        significance, log_odds = _score_features(counts)
        ranked = np.argsort(-significance, kind="stable")[:MAX_FEATURES]
        slots, first_indices = np.unique(
            hashes[ranked] % np.uint64(_HASH_SLOTS), return_index=True
        )
        selected = ranked[first_indices]
        self._rows = np.zeros(_HASH_SLOTS, np.int16)
        self._rows[slots] = np.arange(1, len(selected) + 1)
        self._hashes = np.insert(hashes[selected], 0, 0)
        self.vectors = np.zeros((len(selected) + 1, EMBEDDING_SIZE), np.float32)
        self.vectors[1:, 0] = log_odds[selected]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the known features in ``hashes`` and their embedding rows."""
        rows = self._rows[(hashes & np.uint64(_HASH_SLOTS - 1)).view(np.int64)]
        indices = np.flatnonzero(rows)
        indices = indices[self._hashes[rows[indices]] == hashes[indices]]
        return indices, rows[indices]


class EmbeddingLookup:
    """Embedding lookup and backpropagation for the distinct words in a batch of texts."""

    def __init__(self, features: WordFeatures, words: Embedding, ngrams: Embedding):
        indices, ngram_rows = ngrams.find(features.grams)
        self.numbers = features.numbers
        self.per_text = features.per_text
        self._count = len(features.hashes)
        self._uses = [
            (words, *words.find(features.hashes)),
            (ngrams, features.gram_words[indices], ngram_rows),
        ]

    def vectors(self) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings and apply tanh.

        The result ends with an extra row of zeros.
        """
        summed = [
            np.bincount(feature_word_ids, component, self._count + 1)
            for embedding, feature_word_ids, rows in self._uses
            for component in embedding.vectors[rows].T
        ]
        return np.tanh(np.column_stack(summed).astype(np.float32))

    def descend(
        self, word_ids: np.ndarray, vectors: np.ndarray, scaled_grads: np.ndarray
    ) -> None:
        """Apply a gradient descent step, given the scaled gradients of these words' ``vectors``."""
        word_grads = np.zeros((self._count + 1, vectors.shape[1]), np.float32)
        np.add.at(word_grads, word_ids, scaled_grads * (1 - vectors**2))
        has_grad = word_grads.any(axis=1)
        for (embedding, feature_word_ids, rows), grads in zip(
            self._uses, np.hsplit(word_grads, 2)
        ):
            mask = has_grad[feature_word_ids]
            np.subtract.at(embedding.vectors, rows[mask], grads[feature_word_ids[mask]])


def count_features(
    sample: Sample, weights: np.ndarray
) -> tuple[FeatureCounts, FeatureCounts]:
    """Return the word hashes and the n-gram hashes, each with weighted counts per label.

    A word is counted once per text, but only once overall towards its n-grams. A stem therefore
    needs many distinct words to become significant, and a benign word isn't penalized for sharing
    a substring with a single toxic one.
    """
    words = ngrams = np.empty(0, np.uint64), np.empty((len(LABELS), 0), np.float32)
    for features, counts in _word_counts(sample, weights):
        words = _merge_counts(words, features.hashes, counts)
    totals = np.maximum(words[1].sum(axis=0), 1)
    for features, counts in _word_counts(sample, weights):
        counts /= totals[np.searchsorted(words[0], features.hashes)]
        ngrams = _merge_counts(ngrams, features.grams, counts[:, features.gram_words])
    return words, ngrams


def _word_counts(
    sample: Sample, weights: np.ndarray
) -> Iterator[tuple[WordFeatures, np.ndarray]]:
    for chunk in text_chunks(sample.texts):
        features = WordFeatures.of(sample.texts[chunk])
        vocab_size = len(features.hashes)
        pairs = pa.array(
            segment_ids(features.per_text) * vocab_size + features.numbers
        ).unique()
        text_ids, word_ids = np.divmod(pairs.to_numpy(), max(vocab_size, 1))
        bins = sample.labels[chunk][text_ids] * vocab_size + word_ids
        counts = np.bincount(bins, weights[chunk][text_ids], len(LABELS) * vocab_size)
        yield features, counts.astype(np.float32).reshape(len(LABELS), vocab_size)


def _merge_counts(
    acc: FeatureCounts, hashes: np.ndarray, counts: np.ndarray
) -> FeatureCounts:
    unique_hashes, inverse = np.unique(
        np.concatenate((acc[0], hashes)), return_inverse=True
    )
    sums = [
        np.bincount(inverse, row, len(unique_hashes))
        for row in np.hstack((acc[1], counts))
    ]
    return unique_hashes, np.array(sums, np.float32)


def _grams(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of words padded with boundary markers, and each one's word id."""
    offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(offsets[-1] + 8, _BOUNDARY_MARKER, np.uint8)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = data[
        concat_ranges(starts, lengths)
    ]
    windows = np.ndarray(offsets[-1], "<u8", padded, strides=(1,))
    ngrams, word_ids = [], []
    for size in NGRAM_BYTES:
        counts = np.maximum(lengths + 3 - size, 0)
        ngrams.append(
            windows[concat_ranges(offsets[:-1], counts)] << np.uint64(64 - 8 * size)
        )
        word_ids.append(segment_ids(counts))
    return mix64(np.concatenate(ngrams)), np.concatenate(word_ids)


def _score_features(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's log-likelihood ratio against independence and damped log-odds ratio."""
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = priors * counts.sum(axis=0)
    significance = (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(axis=0)
    rates = counts / priors + 1
    confidence = 0.5 + 0.5 * np.tanh((significance - SIGNIFICANCE_THRESHOLD) / 2)
    # Ratios below e reflect topic and language rather than informative words.
    return significance, confidence * np.maximum(np.log(rates[1] / rates[0]) - 1, 0) / 6
