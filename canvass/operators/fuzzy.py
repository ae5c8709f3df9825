"""Fuzzy joins on strings within a Levenshtein distance of 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.joins import (
    candidate_join,
    join_group_summary,
    find_large_blocks,
    lookup_join,
    collect_salts,
)
from canvass.operators.linkage import LARGE_BLOCK_THRESHOLD
from canvass.workspace import materialize

# Possible changes in string length from a single edit.
_LENGTH_DELTAS = (-1, 0, 1)


def _explode_half_blocks(
    df: DataFrame,
    exact_keys: Sequence[str],
    text_col: str,
    length_deltas: Sequence[int],
) -> DataFrame:
    """Explode rows into prefix and suffix blocking keys (``_block``) for each length delta.

    The prefix and suffix are sized as the two halves of a string of the adjusted length.
    """
    blocks = []
    for delta in length_deltas:
        length = F.length(text_col) + delta
        prefix_length = F.shiftright(length, 1)
        halves = F.left(text_col, prefix_length), F.right(
            text_col, length - prefix_length
        )
        blocks += [
            F.xxhash64(*exact_keys, length, F.lit(i), half)
            for i, half in enumerate(halves)
        ]
    return df.withColumn("_block", F.explode(F.array(*blocks)))


def _split_skewed_blocks(
    df: DataFrame, skewed_blocks: DataFrame, text_col: str
) -> DataFrame:
    """Split skewed blocks into sub-blocks for the string and each single-character deletion."""

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64("_block", F.overlay(text_col, F.lit(""), position, 1))

    variants = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(text_col) + 1), hash_deletion_variant)
    )
    flagged = lookup_join(
        df, skewed_blocks.withColumn("_crowded", F.lit(True)), ["_block"], text_col
    )
    blocks = F.when(F.col("_crowded"), variants).otherwise(F.array("_block"))
    return flagged.withColumn("_block", F.explode(blocks)).drop("_crowded")


def one_edit_join(
    left: DataFrame,
    right: DataFrame,
    exact_keys: Sequence[str],
    text_col: str,
    left_id: str,
    right_id: str,
    skew_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all pairs that match on ``exact_keys`` and are within one edit on ``text_col``.

    Adds the edit distance as ``edits`` (0 or 1). A single edit leaves one half of a string
    unchanged, so distinct strings are equi-joined on their halves. Blocks with more than
    ``skew_threshold`` rows are joined on deletion variants instead: two matching strings become
    equal after deleting at most one character from each. This costs one row per character, but
    rarely compares more distant strings, even when many are similar. Both inputs are read
    multiple times.
    """
    keys = [*exact_keys, text_col]
    left_blocks = _explode_half_blocks(
        left.dropna(subset=keys), exact_keys, text_col, _LENGTH_DELTAS
    )
    right = right.dropna(subset=keys).withColumnRenamed(text_col, "_near")
    skewed_blocks = find_large_blocks(
        left_blocks,
        _explode_half_blocks(right, exact_keys, "_near", [0]),
        skew_threshold,
    ).select("_block")

    distinct_left = left.dropna(subset=keys).groupBy(*keys).agg(collect_salts(left_id))
    sides = {
        text_col: _explode_half_blocks(
            distinct_left, exact_keys, text_col, _LENGTH_DELTAS
        ),
        "_near": _explode_half_blocks(
            right.select(*exact_keys, "_near").distinct(), exact_keys, "_near", [0]
        ),
    }
    if not skewed_blocks.isEmpty():
        sides = {
            name: _split_skewed_blocks(df, skewed_blocks, name)
            for name, df in sides.items()
        }
    matches = (
        sides[text_col]
        .join(sides["_near"], ["_block", *exact_keys])
        .select(
            *keys, "_near", "_salts", F.levenshtein(text_col, "_near", 1).alias("edits")
        )
        .filter(F.col("edits") >= 0)
        .dropDuplicates([*keys, "_near"])
    )
    matched_left = materialize(
        join_group_summary(left, matches, keys, left_id, "inner")
    )
    return candidate_join(
        matched_left, right, [*exact_keys, "_near"], left_id, right_id
    ).drop("_near")
