"""Greedy one-to-one matching, falling back to the next best candidate if the best is already matched.

Pairs are processed in order of age difference, title agreement, left id and right id, and a pair is
accepted unless either person is already matched. Each name group is matched independently, using a
strategy chosen by its size. All strategies give the same result.

* Up to ``LARGE_BLOCK_THRESHOLD`` rows (most groups): enumerate and fold the pairs in the JVM.
* Up to ``TASK_ROWS`` rows: match from candidate queues in one task, without enumerating pairs.
* Larger groups: distribute matching across tasks until the remaining rows fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.assignment_steps import PAIR_SCHEMA, settle_name
from canvass.operators.crowded_assignment import match_best_tier
from canvass.operators.frames import union_all
from canvass.operators.joins import join_group_summary, collect_salts
from canvass.operators.linkage import (
    LARGE_BLOCK_THRESHOLD,
    rename_candidate_columns,
    match_quality_order,
    sort_key,
    with_comparison_features,
)
from canvass.workspace import materialize

TASK_ROWS = 200_000

_PERSON_COLUMNS = ("left_person", "right_person")


def greedy_match(
    left: DataFrame,
    right: DataFrame,
    name_cols: Sequence[str],
    id_cols: tuple[str, str],
    key_cols: tuple[Sequence[str], Sequence[str]],
    rows_per_task: int = TASK_ROWS,
) -> DataFrame:
    """Return one-to-one matches between rows that agree on ``name_cols`` and ``area``.

    ``id_cols`` and ``key_cols`` give each table's row id and natural key. Rows with the same key
    must have the same name. Each task holds on the order of ``rows_per_task`` rows.
    """
    records = _to_match_records(left, True, name_cols, id_cols[0], key_cols[0]).union(
        _to_match_records(right, False, name_cols, id_cols[1], key_cols[1])
    )
    pending = _filter_with_candidates(records, name_cols)
    fits_in_task = F.col("size") <= rows_per_task
    single_task_dfs = [pending.filter(fits_in_task)]
    match_dfs = []
    while not (oversized := pending.filter(~fits_in_task).drop("size")).isEmpty():
        candidates = _deduplicate_profiles(oversized)
        match_dfs.append(match_best_tier(candidates, name_cols, rows_per_task))
        matched = match_dfs[-1].select(
            F.explode(F.array(*_PERSON_COLUMNS)).alias("person")
        )
        pending = _filter_with_candidates(
            candidates.join(matched, "person", "left_anti"), name_cols
        )
        single_task_dfs.append(pending.filter(fits_in_task))

    remaining = union_all(single_task_dfs)
    is_small = F.col("size") <= LARGE_BLOCK_THRESHOLD
    match_dfs.append(_match_small_groups(remaining.filter(is_small), name_cols))
    match_dfs.append(
        remaining.filter(~is_small)
        .groupBy(*name_cols)
        .applyInArrow(settle_name, PAIR_SCHEMA)
    )
    return (
        union_all(match_dfs)
        .select(*PAIR_SCHEMA.names)
        .toDF(*id_cols, *PAIR_SCHEMA.names[2:])
    )


def _to_match_records(
    df: DataFrame,
    is_left: bool,
    name_cols: Sequence[str],
    id_col: str,
    key_cols: Sequence[str],
) -> DataFrame:
    side = F.lit(is_left).alias("is_left")
    person = F.to_json(F.struct(side, *key_cols)).alias("person")
    return df.select(
        *name_cols, F.col(id_col).alias("row_id"), side, person, "area", "title", "age"
    )


def _filter_with_candidates(records: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Keep records that have a match candidate, and add their count per name group as ``size``."""
    block_cols = [*name_cols, "area"]
    two_sided_blocks = (
        records.dropna(subset=block_cols)
        .groupBy(*block_cols)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_left").alias("lefts"),
            collect_salts("row_id"),
        )
        .filter(F.col("lefts").between(1, F.col("rows") - 1))
    )
    group_size = F.sum("rows").over(Window.partitionBy(*name_cols)).alias("size")
    block_summary = two_sided_blocks.select(*block_cols, "_salts", group_size)
    return materialize(
        join_group_summary(records, block_summary, block_cols, "row_id", "inner")
    )


def _deduplicate_profiles(records: DataFrame) -> DataFrame:
    """Keep the lowest row id per person, area, title and age, as the others can never be matched."""
    grouped = records.groupBy(
        *(column for column in records.columns if column != "row_id")
    )
    return materialize(grouped.agg(F.min("row_id").alias("row_id")))


def _match_small_groups(records: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Match name groups that are small enough to enumerate all candidate pairs."""

    def select_side(is_left: bool, prefix: str) -> DataFrame:
        side_df = records.filter(F.col("is_left") == is_left).drop("is_left", "size")
        return side_df.withColumnsRenamed(
            {"row_id": f"{prefix}_id", "person": f"{prefix}_person"}
        )

    def accept_if_unmatched(acc: Column, pair: Column) -> Column:
        left_matched, right_matched = (
            F.array_contains(acc[col], pair[col]) for col in _PERSON_COLUMNS
        )
        return F.when(left_matched | right_matched, acc).otherwise(
            F.array_append(acc, pair)
        )

    pairs = select_side(True, "left").join(
        rename_candidate_columns(select_side(False, "right")), [*name_cols, "area"]
    )
    pair_struct = F.struct(
        sort_key(match_quality_order()), *PAIR_SCHEMA.names, *_PERSON_COLUMNS
    )
    grouped = (
        with_comparison_features(pairs)
        .groupBy(*name_cols)
        .agg(F.collect_list(pair_struct).alias("pairs"))
    )
    empty_array = F.slice("pairs", 1, 0)
    return grouped.select(
        F.inline(F.aggregate(F.sort_array("pairs"), empty_array, accept_if_unmatched))
    )
