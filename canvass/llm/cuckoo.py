"""A cuckoo filter (Fan et al., 2014) with operations vectorised over arrays of 64-bit hashes."""

from __future__ import annotations

import math

import numpy as np

_BUCKET_SLOTS = 4
_EMPTY = 0
_INITIAL_LOAD = 0.5
_MAX_EVICTIONS = 500
_TAG_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """An approximate membership filter that supports deletion.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Each key is
    stored as a 16-bit fingerprint in one of two buckets; either bucket index can be derived from
    the other and the fingerprint. Only keys that were added may be removed.
    """

    def __init__(self, slots: bytes) -> None:
        self._buckets = np.frombuffer(slots, "<u2").reshape(-1, _BUCKET_SLOTS).copy()
        self._mask = len(self._buckets) - 1

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing these keys, with capacity for about twice as many."""
        bucket_count = 2 ** math.ceil(
            math.log2(len(hashes) / _BUCKET_SLOTS / _INITIAL_LOAD + 2)
        )
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SLOTS * bucket_count))).add(
            hashes
        ):
            bucket_count *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        bucket_indices, fingerprints = self._locate(hashes)
        return self._holds(bucket_indices, fingerprints) | self._holds(
            self._other(bucket_indices, fingerprints), fingerprints
        )

    def add(self, hashes: np.ndarray) -> bool:
        """Insert the keys and return whether all insertions succeeded.

        On failure, the filter has lost some keys and must be rebuilt.
        """
        bucket_indices, fingerprints = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            unique_buckets, first_indices = np.unique(bucket_indices, return_index=True)
            is_empty = self._buckets[unique_buckets] == _EMPTY
            eviction_slots = rng.integers(_BUCKET_SLOTS, size=len(unique_buckets))
            target_slots = unique_buckets, np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            self._buckets[target_slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self._buckets[target_slots],
            )
            is_pending = fingerprints != _EMPTY
            bucket_indices = self._other(bucket_indices, fingerprints)[is_pending]
            fingerprints = fingerprints[is_pending]
        return not len(fingerprints)

    def remove(self, hashes: np.ndarray) -> None:
        bucket_indices, fingerprints = self._locate(hashes)
        while len(fingerprints):
            bucket_indices = np.where(
                self._holds(bucket_indices, fingerprints),
                bucket_indices,
                self._other(bucket_indices, fingerprints),
            )
            unique_buckets, first_indices = np.unique(bucket_indices, return_index=True)
            matches = self._buckets[unique_buckets] == fingerprints[first_indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("A key to be removed is not in the filter.")
            self._buckets[unique_buckets, matches.argmax(axis=1)] = _EMPTY
            bucket_indices = np.delete(bucket_indices, first_indices)
            fingerprints = np.delete(fingerprints, first_indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & self._mask, (hashes >> 32) % 0xFFFF + 1

    def _other(
        self, bucket_indices: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (
            bucket_indices ^ (fingerprints * _TAG_HASH_MULTIPLIER >> 8 | 1)
        ) & self._mask

    def _holds(
        self, bucket_indices: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (self._buckets[bucket_indices] == fingerprints[:, None]).any(axis=1)
