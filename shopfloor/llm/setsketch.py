"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element generates an ascending sequence of exponentially spaced points, each assigned to a
random register. A register stores the negated logarithm of its minimum point, quantised to one
byte. The sketch of a union is therefore the element-wise maximum of the sketches, and the
probability that two sets match in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from shopfloor.llm.arrays import GOLDEN_GAMMA, segment_ids, mix64

# With this base and rate, register values 1 to 254 cover cardinalities from 1 to 100 million.
BASE = 1.15
RATE = 20.0

_GOLDEN_SECTION = (5**0.5 - 1) / 2
_SEARCH_STEPS = 16


def sketch(hashes: np.ndarray, sizes: np.ndarray, registers: int) -> np.ndarray:
    """Build one row of registers per set from the sets' concatenated 64-bit element ``hashes``."""
    min_points = np.full((len(sizes), registers), np.inf, np.float32)
    set_ids = segment_ids(sizes)
    points = np.zeros(len(hashes), np.float32)
    num_draws = 0
    while len(hashes):
        # Small sets need many points per element, so draw them in increasingly large batches.
        counters = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        random_bits = mix64(hashes + counters[:, None] * GOLDEN_GAMMA).view("<u4")
        steps = -np.log(
            (random_bits[:, ::2].astype(np.float32) + 0.5) * np.float32(2.0**-32)
        )
        for row in steps:
            points = np.add(row, points, out=row)
        register_indices = set_ids * registers + random_bits[:, 1::2] % np.uint32(
            registers
        )
        np.minimum.at(min_points.ravel(), register_indices.ravel(), steps.ravel())
        # Drop an element once its points are too large to update any register of its set.
        active = np.flatnonzero(points < min_points.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        points = points[active]
        num_draws += len(counters)
    with np.errstate(divide="ignore"):
        exponents = 1 - np.log(
            min_points.astype(np.float64) / (RATE * registers)
        ) / np.log(BASE)
    return np.clip(exponents, 0, 255).astype(np.uint8)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(one, other)


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch's registers, using a different seed per band."""
    bands = sketches.reshape(len(sketches), num_bands, -1).astype(np.uint64)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for register in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, register])
    return keys


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches with known set sizes.

    Uses the counts of larger, smaller and equal registers, which are more informative than the
    equal count alone. The sets must not be empty.
    """

    def __init__(
        self,
        one: np.ndarray,
        other: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ):
        self._larger = (one > other).sum(axis=1)
        self._smaller = (one < other).sum(axis=1)
        self._equal = one.shape[1] - self._larger - self._smaller
        self._share = size / (size + other_size)
        self.highest = np.minimum(size, other_size) / np.maximum(size, other_size)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood at ``similarity``."""
        p_larger = _exceedance_probability(self._share - (1 - self._share) * similarity)
        p_smaller = _exceedance_probability(1 - self._share - self._share * similarity)
        return (
            self._larger * np.log(p_larger)
            + self._smaller * np.log(p_smaller)
            + self._equal * np.log1p(-p_larger - p_smaller)
        )

    def estimate(self) -> np.ndarray:
        """Estimate similarity by maximising the concave log-likelihood (golden-section search)."""
        low = np.zeros_like(self.highest)
        high = self.highest
        for _ in range(_SEARCH_STEPS):
            step = _GOLDEN_SECTION * (high - low)
            increasing = self.log_at(high - step) < self.log_at(low + step)
            low, high = np.where(increasing, high - step, low), np.where(
                increasing, high, low + step
            )
        return (low + high) / 2

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return a mask of pairs that may reach ``threshold``, using a likelihood-ratio test."""
        capped_estimate = np.minimum(self.estimate(), threshold)
        plausible = self.log_at(threshold) - self.log_at(capped_estimate) >= np.log(
            miss_rate
        )
        return plausible & (self.highest >= threshold - 1e-12)


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set has the larger register), given the fraction of the union exclusive to it."""
    return -np.log1p(-np.maximum(exclusive_fraction, 1e-12) * (1 - 1 / BASE)) / np.log(
        BASE
    )
