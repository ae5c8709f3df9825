"""Tests for batch inference with decision trees."""

import numpy as np
import pytest

from canvass.models import forest
from canvass.models.forest import LEAF, PackedMatrix, Node, _find_leaves


@pytest.mark.parametrize("splits, bytes_per_row", [(63, 1), (200, 2)])
def test_find_leaves_returns_leaf_indices_in_smallest_dtype(splits, bytes_per_row):
    leaf = Node(LEAF, 0.0, LEAF, LEAF, False, 0.0, 0.0, 1.0)
    nodes = []
    for i in range(splits):
        nodes += [Node(0, i + 1.0, 2 * i + 1, 2 * i + 2, False, 0.0, 1.0, 1.0), leaf]
    matrix = PackedMatrix(np.array([[*range(splits), np.nan]]), {0: (0, None)})
    leaf_indices = _find_leaves([*nodes, leaf], 0, matrix)
    assert leaf_indices.tolist() == [*range(1, 2 * splits, 2), 2 * splits]
    assert leaf_indices.itemsize == bytes_per_row


def test_split_results_are_cached_up_to_size_limit(monkeypatch):
    monkeypatch.setattr(forest, "REMEMBERED_BYTES", 6)
    matrix = PackedMatrix(np.array([[0.0, 1.0, np.nan]]), {0: (0, None)})
    node = Node(0, 1.0, 1, 2, False, 0.0, 1.0, 1.0)
    splits = [node, node._replace(missing_left=True), node._replace(threshold=2.0)]
    masks = list(map(matrix.goes_left, splits))
    assert np.array(masks, int).tolist() == [[1, 0, 0], [1, 0, 1], [1, 1, 0]]
    repeat_masks = [
        matrix.goes_left(split._replace(left_no=5, right_no=6)) for split in splits
    ]
    assert [a is b for a, b in zip(repeat_masks, masks)] == [True, True, False]
