"""Bulk-synchronous best-fit bin packing of document pieces into bounded-length sequences.

Each superstep range-sorts the pending pieces together with every sequence's gap (its remaining
capacity) by descending size. Assignment is then bracket matching: a gap opens a bracket and a piece
closes one, so each piece gets the smallest fitting gap not taken by an earlier piece. The nesting
depth is a running total, and matched pairs are adjacent within a depth. Gaps are then reduced by
the sizes of their assigned pieces, and unmatched pieces carry over to the next superstep.

Packing is global: any piece can be assigned to any sequence. Only a size histogram is collected to
the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.frames import union_all
from canvass.operators.ranking import running_totals
from canvass.workspace import materialize


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and store their pieces contiguously, longest first. Ties are
    broken by a hash of ``doc_id`` and ``piece`` for determinism. Duplicate rows and rows with a
    null id are all packed. Existing ``sequence_id`` and ``offset`` columns are overwritten. Raises
    ValueError if a length is null or outside the range 1 to ``capacity``.
    """
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
        )
    )
    pending = indexed_pieces.select(
        "id",
        F.col("row.length").cast("long").alias("size"),
        F.lit(True).alias("is_piece"),
        F.xxhash64("row.doc_id", "row.piece").alias("rank"),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "rank", "id"
    )
    offset = F.sum("size").over(sequence_window) - F.col("size")
    assignments = _placed(pending, capacity).select(
        "id", "sequence_id", offset.alias("offset")
    )
    return indexed_pieces.join(assignments, "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``length``, concatenated ``token_ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class _SizeHistogram(NamedTuple):
    """Counts of pending pieces and open gaps, indexed by size."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame, capacity: int) -> _SizeHistogram:
        size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
        histogram = cls(*np.zeros((2, capacity + 1), np.int64))
        for is_piece, length, count in (
            entries.groupBy("is_piece", size).count().collect()
        ):
            (histogram.pieces if is_piece else histogram.gaps)[length] = count
        if histogram.pieces[0]:
            raise ValueError(
                f"{histogram.pieces[0]} pieces are not 1 to {capacity} tokens long."
            )
        return histogram

    @property
    def lengths(self) -> list[int]:
        return np.flatnonzero(self.pieces).tolist()

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences, from the count and volume of the longer pieces."""
        capacity, lower_bound = len(self.pieces) - 1, 0
        for min_size in self.lengths:
            sizes = np.arange(min_size, capacity + 1)
            pieces = self.pieces[min_size:]
            gaps = self.gaps[min_size:]
            count_bound = -(
                (gaps @ (sizes // min_size) - pieces.sum()) // (capacity // min_size)
            )
            volume_bound = -((gaps - pieces) @ sizes // capacity)
            lower_bound = max(lower_bound, count_bound, volume_bound)
        return int(lower_bound)

    def offers_needed(self) -> int:
        """Return the fewest slots per gap that fit all pieces, or the maximum if none suffices."""
        max_slots = np.arange(len(self.gaps)) // self.lengths[-1]
        for num_slots in range(1, max_slots[-1]):
            if self.gaps @ np.minimum(max_slots, num_slots) >= self.pieces.sum():
                return num_slots
        return int(max_slots[-1])


def _placed(entries: DataFrame, capacity: int) -> DataFrame:
    """Run supersteps until every piece has a ``sequence_id``. A gap's ``id`` is its sequence id."""
    assigned_dfs = [entries.limit(0).withColumn("sequence_id", F.col("id"))]
    num_sequences = 0
    while (histogram := _SizeHistogram.of(entries, capacity)).lengths:
        num_new = histogram.sequences_needed()
        new_gaps = entries.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).withColumns({"size": F.lit(capacity), "is_piece": F.lit(False)})
        num_sequences += num_new
        candidates = union_all([entries, new_gaps]).filter(
            F.col("size") >= histogram.lengths[0]
        )
        matches = materialize(_match_pieces_to_gaps(candidates, histogram))
        assigned_dfs.append(matches.filter(F.col("sequence_id").isNotNull()))
        entries = materialize(_remaining_entries(candidates, matches))
    return union_all(assigned_dfs)


def _match_pieces_to_gaps(entries: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Return each piece with the ``sequence_id`` of its matched gap, or null if unmatched."""
    is_piece = F.col("is_piece")
    # A gap that fits n of the longest pieces can safely accept n pieces of any length.
    max_slots = F.greatest(F.expr(f"size div {histogram.lengths[-1]}"), F.lit(1))
    num_slots = F.when(is_piece, 1).otherwise(
        F.least(max_slots, F.lit(histogram.offers_needed()))
    )
    brackets = entries.select(
        "*",
        F.explode(F.sequence(F.lit(1), num_slots)).alias("offer"),
        F.when(is_piece, -1).otherwise(1).alias("step"),
    )
    sort_keys = [F.desc("size"), "is_piece", "rank", "id", "offer"]
    # Within a depth, gaps and pieces alternate, with at most one of each per size.
    depth = F.col("step_so_far") + is_piece.cast("int")
    matched_gap_id = F.lag("id").over(Window.partitionBy(depth).orderBy(*sort_keys))
    cumulative = running_totals(brackets, [], sort_keys, ["step"])
    return cumulative.select(
        *entries.columns, matched_gap_id.alias("sequence_id")
    ).filter(is_piece)


def _remaining_entries(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the unmatched pieces and the gaps with their remaining capacity."""
    is_matched = F.col("sequence_id").isNotNull()
    gap_sizes = entries.filter(~F.col("is_piece")).select("id", "size")
    size_deltas = matches.filter(is_matched).select("sequence_id", -F.col("size"))
    gaps = gap_sizes.union(size_deltas).groupBy("id").agg(F.sum("size").alias("size"))
    open_gaps = gaps.filter(F.col("size") > 0).withColumn("is_piece", F.lit(False))
    return union_all([matches.filter(~is_matched).drop("sequence_id"), open_gaps])
