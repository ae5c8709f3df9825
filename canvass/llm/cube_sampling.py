"""Cube method sampling (Deville and Tillé, 2004), balanced on unit count and total size."""

from __future__ import annotations

import numpy as np

# The flight phase stops at this many undecided units; the landing phase enumerates their outcomes.
LANDING_UNITS = 8

_ROUNDING_TOLERANCE = 1e-9
# A unit counts as large if its size exceeds _GIANT_RATIO times the mean size.
_GIANT_RATIO, _GIANT_MOVES = 6, 64


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most ``LANDING_UNITS`` inclusion probabilities to 0 or 1.

    The expected unit count and total size are preserved. Any three units have a direction in the
    null space of both constraints. Each triple steps forwards or backwards along it until one unit
    is decided, with the sign drawn so that every probability is unchanged in expectation.
    """
    probs = probs.copy()
    _resolve_large_units(probs, sizes, rng)
    while len(undecided := _undecided_indices(probs)) > LANDING_UNITS:
        triple_count = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * triple_count].reshape(
            triple_count, 3
        )
        probs[triples] = _take_random_step(
            probs[triples], _balanced_directions(sizes[triples]), rng
        )
    return probs


def _resolve_large_units(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Balance each large unit against all other undecided units, split into two halves by size.

    Updates ``probs`` in place. Balanced against only two typical units, a large unit's probability
    would barely change, leaving it undecided and increasing the landing phase error.
    """
    for _ in range(_GIANT_MOVES):
        undecided = _undecided_indices(probs)
        undecided = undecided[np.argsort(sizes[undecided], kind="stable")]
        if (
            len(undecided) <= LANDING_UNITS
            or sizes[undecided[-1]] <= _GIANT_RATIO * sizes[undecided].mean()
        ):
            break
        groups = [*np.array_split(undecided[:-1], 2), undecided[-1:]]
        group_counts = np.array([len(group) for group in groups])
        group_direction = _balanced_directions(
            np.array([[sizes[group].mean() for group in groups]])
        )
        direction = np.repeat(group_direction / group_counts, group_counts, axis=1)
        probs[undecided] = _take_random_step(probs[undecided][None], direction, rng)[0]


def _balanced_directions(sizes: np.ndarray) -> np.ndarray:
    """Return a direction that preserves unit count and total size for each row of three sizes."""
    directions = np.cross(sizes, np.ones(3))
    directions[~directions.any(axis=1)] = (1, -1, 0)
    return directions


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    forward_step = _max_step_size(probs, directions)
    backward_step = _max_step_size(probs, -directions)
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    updated_probs = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    rounded_probs = np.rint(updated_probs)
    return np.where(
        np.abs(updated_probs - rounded_probs) < _ROUNDING_TOLERANCE,
        rounded_probs,
        updated_probs,
    )


def _max_step_size(probs: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step that keeps each row within the unit cube."""
    distance_to_bound = np.where(directions > 0, 1 - probs, probs)
    with np.errstate(divide="ignore"):
        return (distance_to_bound / np.abs(directions)).min(axis=1)


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining inclusion probabilities to 0 or 1, minimising the error in total size.

    Only outcomes within one unit of the expected count are considered. The size error is at most
    the size of the largest undecided unit.
    """
    undecided = _undecided_indices(probs)
    outcomes = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = outcomes - probs[undecided]
    size_errors = np.where(
        np.abs(deltas.sum(axis=1)) <= 1, np.abs(deltas @ sizes[undecided]), np.inf
    )
    inclusion_indicators = probs.copy()
    inclusion_indicators[undecided] = outcomes[size_errors.argmin()]
    return inclusion_indicators
