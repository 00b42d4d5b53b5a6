"""Word shingle sets, either hashed for sketching or integer-encoded for exact comparison.

A shingle is ``width`` consecutive words. A text with fewer words yields a single shingle, and a
text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shopfloor.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    mix64,
    concat_ranges,
)
from shopfloor.llm.texts import Words


def hashed_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text."""
    hashes = np.uint64(0)
    for column in _shingle_columns(words.hashes(), words.per_text, width):
        hashes = (hashes + column) * GOLDEN_GAMMA
    return _distinct_per_text(mix64(hashes), _shingle_counts(words.per_text, width))


def exact_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hashed_sets``, but with integer codes that are collision-free within these texts."""
    word_ids = words.numbers().astype(np.int64) + 1
    radix = int(word_ids.max(initial=0)) + 1
    counts = _shingle_counts(words.per_text, width)
    codes = np.zeros(counts.sum(), np.int64)
    for column in _shingle_columns(word_ids, words.per_text, width):
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + column
    return _distinct_per_text(codes, counts)


def _shingle_counts(word_counts: np.ndarray, width: int) -> np.ndarray:
    return np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))


def _shingle_columns(
    values: np.ndarray, word_counts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield one array per word position across all shingles, zero-padding short texts."""
    text_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(text_offsets[-1], values.dtype)
    padded[concat_ranges(text_offsets[:-1], word_counts)] = values
    shingle_starts = concat_ranges(
        text_offsets[:-1], _shingle_counts(word_counts, width)
    )
    return (padded[position:][shingle_starts] for position in range(width))


def _distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(text_offsets, text_offsets[1:]):
        values[start:end].sort()
    text_ids = segment_ids(counts)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_ids[1:] != text_ids[:-1])
    return values[is_first], np.bincount(text_ids[is_first], minlength=len(counts))
