"""Fitted trees, and their evaluation on one batch of rows inside a task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from canvass.operators.encoding import Packing

LEAF = -1
# A batch remembers the outcomes of splits in up to this many bytes.
REMEMBERED_BYTES = 2**25


class Node(NamedTuple):
    """A split sends values below ``threshold`` left. A leaf has ``LEAF`` for slot and children."""

    slot: int
    threshold: float
    left_no: int
    right_no: int
    missing_left: bool
    leaf_value: float
    gain: float
    cover: float


NODE_DTYPE = np.dtype(
    list(zip(Node._fields, ("i4", "f8", "i4", "i4", "?", "f8", "f8", "f8")))
)


@dataclass(frozen=True)
class Forest:
    """Trees whose leaves add to the log-odds of ``base_score``.

    A tree is an array of ``NODE_DTYPE``, indexed by node number, with the root first.
    """

    base_score: float
    trees: tuple[np.ndarray, ...]

    @classmethod
    def from_table(cls, base_score: float, table: pa.Table) -> Forest:
        ordered = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        nodes = np.empty(ordered.num_rows, NODE_DTYPE)
        for name in Node._fields:
            nodes[name] = ordered[name].to_numpy()
        roots = np.flatnonzero(ordered["node_no"].to_numpy() == 0)
        return cls(base_score, tuple(np.split(nodes, roots)[1:]))

    def to_table(self) -> pa.Table:
        sizes = [len(tree) for tree in self.trees]
        nodes = np.concatenate(self.trees)
        return pa.table(
            {
                "tree_no": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                "node_no": np.concatenate(
                    [np.arange(size, dtype=np.int32) for size in sizes]
                ),
                **{name: nodes[name].copy() for name in Node._fields},
            }
        )

    def first(self, trees: int) -> Forest:
        return Forest(self.base_score, self.trees[:trees])

    @property
    def base_log_odds(self) -> float:
        return math.log(self.base_score / (1 - self.base_score))

    def tested_slots(self) -> list[int]:
        return sorted(
            {slot for tree in self.trees for slot in tree["slot"].tolist()} - {LEAF}
        )

    def node_lists(self) -> Iterator[list[Node]]:
        return (list(map(Node._make, tree.tolist())) for tree in self.trees)

    def log_odds(self, matrix: PackedMatrix, stages: Sequence[int]) -> np.ndarray:
        """Rows by stages: the log-odds after each of the given numbers of trees."""
        total = np.full(matrix.rows, self.base_log_odds)
        after = {0: total}
        for count, nodes in enumerate(self.first(max(stages)).node_lists(), start=1):
            total = (
                total
                + self.trees[count - 1]["leaf_value"][_find_leaves(nodes, 0, matrix)]
            )
            if count in stages:
                after[count] = total
        return np.column_stack([after[count] for count in stages])


def _find_leaves(nodes: list[Node], node_no: int, matrix: PackedMatrix) -> np.ndarray:
    node = nodes[node_no]
    if node.slot == LEAF:
        return np.min_scalar_type(len(nodes)).type(node_no)
    left, right = (
        _find_leaves(nodes, child, matrix) for child in (node.left_no, node.right_no)
    )
    # Narrow arithmetic is several times faster than np.where on an unpredictable condition.
    return right ^ matrix.goes_left(node).view(np.uint8) * (left ^ right)


def lists_to_matrix(rows: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a two-dimensional array, entries by rows; null is NaN."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(rows), len(values) // max(len(rows), 1)).T
    )


def to_list_array(values: pa.Array, rows: int) -> pa.ListArray:
    """Values in row order as one equally long list per row."""
    width = len(values) // max(rows, 1)
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values)


class PackedMatrix:
    """A batch of packed rows that answers as if it were the wide one-hot matrix."""

    def __init__(self, packed: np.ndarray, packing: Packing) -> None:
        self.packed = packed
        self.packing = packing
        self.rows = packed.shape[1]
        self._outcomes: dict[tuple[int, float, bool], np.ndarray] = {}

    def column(self, slot: int) -> np.ndarray:
        entry, code = self.packing[slot]
        return self.packed[entry] if code is None else self.packed[entry] == code

    def goes_left(self, node: Node) -> np.ndarray:
        """The result is shared and read-only, since the trees of a forest repeat their splits."""
        split = node.slot, node.threshold, node.missing_left
        if (outcome := self._outcomes.get(split)) is None:
            values = self.column(node.slot)
            outcome = (
                ~(values >= node.threshold)
                if node.missing_left
                else values < node.threshold
            )
            outcome.flags.writeable = False
            if len(self._outcomes) * self.rows < REMEMBERED_BYTES:
                self._outcomes[split] = outcome
        return outcome
