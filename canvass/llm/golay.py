"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word lies within three bits of exactly one codeword, so decoding hashes it to a 12-bit
index that its close neighbours tend to share (Berkovich and El-Qawasmeh, "Reversing the
Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then by
the pigeonhole principle some pair of segments contains at most two of those bits. Within that pair,
both are at most one bit flip from a common midpoint. Each fingerprint gets a key for every pair of
indices it decodes to with at most one flip, so both fingerprints share the midpoint's key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each segment. Segments are zero-padded to a full word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A word and its neighbours decode to its own codeword and at most five others.
_MAX_INDICES = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_masks(width: int) -> np.ndarray:
    """Build per-syndrome XOR masks that map a word's high bits to its own and neighbouring indices.

    The mask for the word's own index comes first, and rows are padded with -1.
    """
    bits = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bits, weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bits[:width]])
    masks = (
        flips ^ errors[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
    ) >> _CHECK_BITS
    unique_masks = (list(dict.fromkeys(row)) for row in masks.tolist())
    return np.array(
        [row + [-1] * (_MAX_INDICES - len(row)) for row in unique_masks], np.int16
    )


class GolayHasher:
    """Hashes each fingerprint to up to 33 keys; any two within ``MAX_DISTANCE`` bits share one."""

    def __init__(self) -> None:
        self._corrections = {
            width: _build_correction_masks(width) for _, width in _SEGMENTS
        }

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all hash keys and, for each key, the position of its fingerprint."""
        indices = [
            self._nearby_indices(fingerprints, *segment) for segment in _SEGMENTS
        ]
        columns = []
        for pair_idx, (high, low) in enumerate(combinations(indices, 2)):
            high = (pair_idx << _INDEX_BITS | high) << _INDEX_BITS
            columns += [high | low[:, :1], high[:, :1] | low[:, 1:]]
        keys = np.hstack(columns)
        is_valid = keys >= 0
        return keys[is_valid], np.nonzero(is_valid)[0]

    def _nearby_indices(
        self, fingerprints: np.ndarray, offset: int, width: int
    ) -> np.ndarray:
        """Return a segment's indices, one row per fingerprint, padded with negative values."""
        words = (fingerprints >> offset & (1 << width) - 1).astype(np.int32)
        return (words >> _CHECK_BITS)[:, None] ^ self._corrections[width][
            _compute_syndromes(words)
        ]
