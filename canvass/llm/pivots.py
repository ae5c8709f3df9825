"""NumPy routines for the permutation index, operating on one batch of vectors at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_REFINEMENT_ITERATIONS = 4
_ROW_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 32_768


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape ``(len(left), len(right))``.

    Uses a single matrix product, which is accurate enough for ranking but not exact.
    """
    centre = right.mean(axis=0, dtype=np.float64)
    left, right = left - centre, right - centre
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


@dataclass(frozen=True)
class Pivots:
    """Reference points for the index. Nearby vectors rank them similarly by distance."""

    points: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, pivot_count: int) -> Pivots:
        """Initialize pivots from distinct sample vectors and refine with k-means-style updates."""
        sample = np.unique(sample.astype(np.float64), axis=0)
        pivots = cls(np.random.default_rng(0).permutation(sample)[:pivot_count])
        for _ in range(_REFINEMENT_ITERATIONS):
            nearest = pivots.nearest(sample, 1)[:, 0]
            sums = pivots.points.copy()
            np.add.at(sums, nearest, sample)
            pivots = cls(
                sums / (np.bincount(nearest, minlength=len(sums)) + 1)[:, None]
            )
        return pivots

    def __len__(self) -> int:
        return len(self.points)

    def nearest(self, vectors: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return each vector's permutation prefix: its nearest pivot indices, sorted by distance."""
        prefix_length = min(prefix_length, len(self))
        prefixes = np.empty((len(vectors), prefix_length), np.int16)
        for start in range(0, len(vectors), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            distances = squared_distances(vectors[batch], self.points)
            pivot_indices = np.argpartition(distances, prefix_length - 1, axis=1)[
                :, :prefix_length
            ]
            order = np.take_along_axis(distances, pivot_indices, axis=1).argsort(axis=1)
            prefixes[batch] = np.take_along_axis(pivot_indices, order, axis=1)
        return prefixes

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Return each pivot's rank in each vector's full permutation, shaped (pivots, vectors)."""
        ranks = np.empty((len(self), len(vectors)), np.int16)
        order = self.nearest(vectors, len(self)).T
        np.put_along_axis(ranks, order, np.arange(len(self))[:, None], axis=0)
        return ranks


def footrule_distances(prefixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return Spearman's footrule distances over each entry's prefix, shaped (entries, queries)."""
    distances = np.zeros((len(prefixes), positions.shape[1]), np.int32)
    for rank, pivots in enumerate(prefixes.T):
        distances += np.abs(positions[pivots] - rank)
    return distances


def exact_distances(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_indices: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Return the Euclidean distance of each given (query, vector) pair in double precision."""
    distances = np.empty(len(query_indices))
    for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        diffs = np.subtract(
            queries[query_indices[batch]],
            vectors[vector_indices[batch]],
            dtype=np.float64,
        )
        distances[batch] = np.sqrt(np.square(diffs).sum(axis=1))
    return distances


def top_k_pair_indices(
    query_ids: np.ndarray, vector_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest distinct ids; ties go to the smaller id."""
    by_id = np.lexsort((scores, vector_ids, query_ids))
    is_first = np.ones(len(by_id), bool)
    is_first[1:] = (np.diff(query_ids[by_id]) != 0) | (np.diff(vector_ids[by_id]) != 0)
    deduplicated = by_id[is_first]
    ranked = deduplicated[np.lexsort((scores[deduplicated], query_ids[deduplicated]))]
    sorted_queries = query_ids[ranked]
    return ranked[
        np.arange(len(ranked)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
