"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each key is stored as a 16-bit fingerprint in one of two candidate buckets. Either bucket can be
derived from the other and the fingerprint, so entries can be moved and deleted without their keys.
There are no false negatives, and the false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

import numpy as np

from shopfloor.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
# Insertions start to fail at a load factor of about 95%.
INITIAL_LOAD = 0.85


class FilterOverflowError(Exception):
    """A fingerprint could not be placed and was lost. The filter must be rebuilt from its keys."""


class CuckooFilter:
    """A cuckoo filter with a power-of-two bucket count, for uniformly distributed uint64 keys."""

    def __init__(self, table: np.ndarray):
        self._table = table.reshape(-1, SLOTS_PER_BUCKET)
        self.buckets = len(self._table)

    @classmethod
    def of(cls, keys: np.ndarray, min_buckets: int = 1) -> CuckooFilter:
        """Build a filter from the keys, doubling the bucket count until they fit."""
        required_buckets = max(
            min_buckets, int(np.ceil(len(keys) / SLOTS_PER_BUCKET / INITIAL_LOAD))
        )
        n_buckets = 1 << (required_buckets - 1).bit_length()
        while True:
            cuckoo_filter = cls(np.zeros(n_buckets * SLOTS_PER_BUCKET, "<u2"))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterOverflowError:
                n_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").copy())

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership: False is definitely absent, True is probably present."""
        fingerprints, primary = self.places(keys)
        candidates = np.hstack(
            (self._table[primary], self._table[self._other(primary, fingerprints)])
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert a fingerprint per key. Each bucket accepts one per round, evicting one if full."""
        fingerprints, buckets = self.places(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                return
            target_buckets, batch_indices = np.unique(buckets, return_index=True)
            is_free = self._table[target_buckets] == 0
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(batch_indices))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            evicted = self._table[target_buckets, slots]
            self._table[target_buckets, slots] = fingerprints[batch_indices]
            fingerprints[batch_indices], buckets[batch_indices] = evicted, self._other(
                target_buckets, evicted
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        if len(fingerprints):
            raise FilterOverflowError

    def delete(self, keys: np.ndarray) -> None:
        """Remove a fingerprint per key. Only keys that were inserted may be deleted."""
        fingerprints, primary = self.places(keys)
        while len(fingerprints):
            in_primary = (self._table[primary] == fingerprints[:, None]).any(axis=1)
            key_buckets = np.where(
                in_primary, primary, self._other(primary, fingerprints)
            )
            target_buckets, batch_indices = np.unique(key_buckets, return_index=True)
            matches = self._table[target_buckets] == fingerprints[batch_indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            self._table[target_buckets, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, batch_indices)
            primary = np.delete(primary, batch_indices)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's nonzero fingerprint and primary bucket index."""
        fingerprints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return fingerprints, (keys % np.uint64(self.buckets)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        hashes = mix64(fingerprints.astype(np.uint64)) % np.uint64(self.buckets)
        return buckets ^ hashes.astype(np.int64)


def probe_and_insert(keys: np.ndarray) -> np.ndarray:
    """Probe a new filter with the keys, inserting each miss, and return a boolean mask of hits.

    Within a group of duplicate keys, at most one is a miss.
    """
    seen = CuckooFilter.of(keys[:0], min_buckets=len(keys) // SLOTS_PER_BUCKET + 1)
    inserted = np.zeros(len(keys), bool)
    pending = np.arange(len(keys))
    while len(pending):
        # Duplicate keys share a bucket, so inserting one key per bucket makes its duplicates hit.
        batch_indices = pending[
            np.unique(seen.places(keys[pending])[1], return_index=True)[1]
        ]
        inserted[batch_indices] = True
        try:
            seen.insert(keys[batch_indices])
        except FilterOverflowError:
            seen = CuckooFilter.of(keys[inserted], 2 * seen.buckets)
        pending = pending[~seen.contains(keys[pending])]
    return ~inserted
