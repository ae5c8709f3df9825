"""Gradient-boosted trees with isotonic calibration, for a dense in-memory feature matrix."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from canvass.operators.calibration import find_pool_starts

TREES, DEPTH, LEARNING_RATE = 60, 3, 0.15

_BINS = 64
# Subsample features at each tree level so that no single feature dominates the model.
_FEATURES_PER_LEVEL = 6
_LEAF_PENALTY, _LEAST_CHILD_HESSIAN = 1.0, 0.5
# Weight of the uncalibrated probability in the final score. It breaks ties caused by calibration.
_RAW_SCORE_WEIGHT = 1e-3


class Trees(NamedTuple):
    """An ensemble of complete binary trees in heap order, with one tree per row of each array.

    Values greater than a node's threshold go to the right child.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, feature_matrix: np.ndarray, labels: np.ndarray, rising: Sequence[int] = ()
    ) -> Trees:
        """Fit the ensemble on binned features using Newton boosting with logistic loss.

        ``rising`` lists the feature indices with a monotonic increasing constraint: a split on
        one of them must not score the right child lower than the left.
        """
        bin_edges = np.array(
            [_compute_bin_edges(values) for values in feature_matrix.T]
        )
        bins = np.column_stack(list(map(np.searchsorted, bin_edges, feature_matrix.T)))
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        base_margin = float(np.log(prior / (1 - prior)))
        margins = np.full(len(feature_matrix), base_margin)
        trees = []
        rng = np.random.default_rng(0)
        for _ in range(TREES):
            probs = _sigmoid(margins)
            *tree, leaf_indices = _grow_tree(
                bins, probs - labels, probs * (1 - probs), rising, rng
            )
            margins += tree[-1][leaf_indices]
            trees.append(tree)
        features, split_bins, leaves = map(np.array, zip(*trees))
        return cls(base_margin, features, bin_edges[features, split_bins], leaves)

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        margins = np.full(len(feature_matrix), self.base)
        row_indices = np.arange(len(feature_matrix))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(feature_matrix), np.intp)
            for _ in range(DEPTH):
                node = (
                    2 * node
                    + 1
                    + (feature_matrix[row_indices, features[node]] > thresholds[node])
                )
            margins += leaves[node - len(features)]
        return margins


class CalibratedTrees(NamedTuple):
    """A tree ensemble with an isotonic calibration curve mapping ``margins`` to ``rates``."""

    trees: Trees
    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        rising: Sequence[int] = (),
    ) -> CalibratedTrees:
        """Fit the ensemble on all rows and the calibration curve on out-of-fold margins."""
        trees = Trees.fit(feature_matrix, labels, rising)
        if not len(feature_matrix):
            return cls(trees, np.zeros(1), np.zeros(1))
        oof_margins = np.empty(len(feature_matrix))
        for fold in np.unique(folds):
            is_holdout = folds == fold
            oof_margins[is_holdout] = Trees.fit(
                feature_matrix[~is_holdout], labels[~is_holdout], rising
            ).margins(feature_matrix[is_holdout])

        unique_margins, inverse_indices, counts = np.unique(
            oof_margins, return_inverse=True, return_counts=True
        )
        positive_counts = np.bincount(
            inverse_indices[labels == 1], minlength=len(unique_margins)
        )
        pool_starts = find_pool_starts(counts, positive_counts)
        rates = np.add.reduceat(positive_counts, pool_starts) / np.add.reduceat(
            counts, pool_starts
        )
        pool_bounds = np.column_stack(
            [pool_starts, np.append(pool_starts[1:], len(unique_margins)) - 1]
        )
        return cls(trees, unique_margins[pool_bounds.ravel()], np.repeat(rates, 2))

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        margins = self.trees.margins(feature_matrix)
        calibrated = np.interp(margins, self.margins, self.rates)
        return calibrated + _RAW_SCORE_WEIGHT * (_sigmoid(margins) - calibrated)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between distinct values, padded with infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.append(midpoints, np.full(_BINS - len(midpoints), np.inf))


def _grow_tree(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    rising: Sequence[int],
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and row leaf indices.

    A split bin is the last bin assigned to the left child.
    """
    row_count, feature_count = bins.shape
    grad_hess = np.repeat([gradient, hessian], feature_count, axis=1)
    node = np.zeros(row_count, np.intp)
    features, split_bins = [], []
    for level in range(DEPTH):
        histogram_indices = (
            (node[:, None] * feature_count + np.arange(feature_count)) * _BINS + bins
        ).ravel()
        shape = (2**level, feature_count, _BINS)
        sums = [
            np.bincount(histogram_indices, weights, np.prod(shape))
            for weights in grad_hess
        ]
        left_sums = np.reshape(sums, (2, *shape)).cumsum(axis=3)
        gain = _compute_split_gains(
            left_sums, np.isin(np.arange(feature_count), rising)
        )
        gain[:, rng.permutation(feature_count)[_FEATURES_PER_LEVEL:]] = -1
        # The last bin sends every row left, which is equivalent to not splitting.
        gain[..., -1] = 0
        feature, split_bin = np.divmod(gain.reshape(2**level, -1).argmax(axis=1), _BINS)
        node = 2 * node + (bins[np.arange(row_count), feature[node]] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    sums = np.array(
        [np.bincount(node, values, 2**DEPTH) for values in (gradient, hessian)]
    )
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        LEARNING_RATE * _leaf_weight(sums),
        node,
    )


def _compute_split_gains(
    left_sums: np.ndarray, monotonic_mask: np.ndarray
) -> np.ndarray:
    """Return the gain of splitting after each bin, shaped (nodes, features, bins).

    Splits that violate the minimum child Hessian or a monotonic constraint get a gain of -1.
    """
    parent_sums = left_sums[..., -1:]
    right_sums = parent_sums - left_sums
    below_min_hessian = np.minimum(left_sums[1], right_sums[1]) < _LEAST_CHILD_HESSIAN
    violates_monotonicity = monotonic_mask[:, None] & (
        _leaf_weight(left_sums) > _leaf_weight(right_sums)
    )
    return np.where(
        below_min_hessian | violates_monotonicity,
        -1,
        _leaf_score(left_sums) + _leaf_score(right_sums) - _leaf_score(parent_sums),
    )


def _leaf_weight(grad_hess_sums: np.ndarray) -> np.ndarray:
    return -grad_hess_sums[0] / (grad_hess_sums[1] + _LEAF_PENALTY)


def _leaf_score(grad_hess_sums: np.ndarray) -> np.ndarray:
    return -grad_hess_sums[0] * _leaf_weight(grad_hess_sums)
