"""Record linkage between two tables of people with no shared id.

Both tables have the same blocking keys, which must match exactly, and the columns ``age`` and
``title``. Candidates within a block are ranked by smallest age difference, then matching title,
then lowest id.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.recoding import absolute_difference, agreement_flag, flag
from canvass.operators.joins import (
    join_group_summary,
    find_large_blocks,
    lookup_join,
    collect_salts,
    with_block_hash,
)
from canvass.workspace import materialize

SortOrder = Sequence[Column | str]

LARGE_BLOCK_THRESHOLD = 64


def rename_candidate_columns(right: DataFrame) -> DataFrame:
    """Rename ``age`` and ``title`` to avoid column name collisions in a join."""
    return right.withColumnsRenamed({"age": "_partner_age", "title": "_partner_title"})


def with_comparison_features(pairs: DataFrame) -> DataFrame:
    """Replace the candidate's age and title with ``age_diff`` and ``title_match_flag``."""
    features = {
        "age_diff": absolute_difference(F.col("age"), F.col("_partner_age")),
        "title_match_flag": agreement_flag(F.col("title"), F.col("_partner_title")),
    }
    return pairs.withColumns(features).drop("_partner_age", "_partner_title")


def match_quality_order() -> list[Column]:
    """Return sort expressions that order candidate pairs from best to worst match."""
    return [F.col("age_diff"), -F.col("title_match_flag")]


def sort_key(order: SortOrder) -> Column:
    """Build a composite sort key from ``order``, ascending with nulls last."""
    return F.struct(*(part for column in order for part in (F.isnull(column), column)))


def order_candidates(
    df: DataFrame,
    block_keys: Sequence[str],
    row_ids: Sequence[str],
    within_partitions: bool = False,
) -> DataFrame:
    """Sort candidate pairs for review: by block, then best match first."""
    order = map(F.asc_nulls_last, [*block_keys, *match_quality_order(), *row_ids])
    return df.sortWithinPartitions(*order) if within_partitions else df.orderBy(*order)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row per key by ``order`` (ascending, nulls last); null keys compare equal.

    Uses an aggregate rather than a window, so a hot key is reduced before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    # The aggregate sorts by its grouping keys; a leading hash avoids most string comparisons.
    best = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.min_by(payload, sort_key(order)).alias("_best")
    )
    return best.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def with_survivor_id(
    df: DataFrame, keys: Sequence[str], order: SortOrder, row_id: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the id of the row ``deduplicate_by_key`` keeps. Scans ``df`` twice."""
    survivor_id = F.min_by(row_id, sort_key(order)).alias(output_col)
    return join_group_summary(
        df, df.groupBy(*keys).agg(survivor_id, collect_salts(row_id)), keys, row_id
    )


def resolve_match_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    row_id: str,
    matched_id: str,
    on_conflict: Literal["drop", "unmatch"] = "drop",
) -> DataFrame:
    """Keep only the first match by ``order`` for each record identified by ``keys``.

    Rows with a null ``matched_id`` are unmatched and always kept. With ``"drop"``, rows that lose
    a conflict are removed. With ``"unmatch"``, they are kept with a null ``matched_id`` and the
    winning ``row_id`` in a new ``lost_to`` column.
    """
    matches = df.withColumn("_alone", F.when(F.col(matched_id).isNull(), F.col(row_id)))
    conflict_keys = [*keys, "_alone"]
    if on_conflict == "drop":
        return deduplicate_by_key(matches, conflict_keys, order).drop("_alone")
    if on_conflict != "unmatch":
        raise ValueError(
            f"on_conflict must be 'drop' or 'unmatch', not {on_conflict!r}"
        )
    is_survivor = F.col("_winner") == F.col(row_id)
    resolved_cols = {
        matched_id: F.when(is_survivor, F.col(matched_id)),
        "lost_to": F.when(~is_survivor, F.col("_winner")),
    }
    with_survivor = with_survivor_id(
        materialize(matches), conflict_keys, order, row_id, "_winner"
    )
    return with_survivor.withColumns(resolved_cols).drop("_alone", "_winner")


def drop_ambiguous(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows whose key occurs exactly once; null keys compare equal."""
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.first(F.struct(*df.columns)).alias("_only")
    )
    return groups.filter(F.col("_rows") == 1).select("_only.*")


def nearest_match(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    left_id: str,
    right_id: str,
    extra_cols: Sequence[str] = (),
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Match each left row to its best candidate, at a cost linear in the row count.

    Adds ``right_id``, the candidate's ``extra_cols``, ``age_diff`` and ``title_match_flag``.
    Unmatched rows get nulls and a flag of 0. Both tables are scanned several times.
    """
    return deduplicate_by_key(
        shortlist_candidates(
            left,
            right,
            block_keys,
            left_id,
            right_id,
            extra_cols,
            large_block_threshold,
        ),
        [left_id, *block_keys],
        [*match_quality_order(), right_id],
    )


def shortlist_candidates(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    left_id: str,
    right_id: str,
    extra_cols: Sequence[str] = (),
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Like ``nearest_match``, but may also return a few lower-ranked candidates per left row.

    This saves a shuffle when the caller deduplicates on a coarser key anyway. Blocks of at most
    ``large_block_threshold`` rows are joined directly. Larger blocks use a nearest-age search,
    which finds the same best candidate without generating all pairs.
    """
    left = with_block_hash(left, block_keys)
    candidates = with_block_hash(
        right.select(*block_keys, "title", "age", right_id, *extra_cols), block_keys
    )
    large_blocks = find_large_blocks(left, candidates, large_block_threshold).select(
        "_block", F.lit(True).alias("_crowded")
    )

    def join_candidates(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
        pairs = left_rows.join(
            rename_candidate_columns(right_rows), ["_block", *block_keys], "left"
        )
        return with_comparison_features(pairs).drop("_block")

    if large_blocks.isEmpty():
        return join_candidates(left, candidates)
    flagged = [
        lookup_join(left, large_blocks, ["_block"], left_id),
        lookup_join(candidates, large_blocks, ["_block"], right_id),
    ]
    small = (rows.filter(F.isnull("_crowded")).drop("_crowded") for rows in flagged)
    large = (rows.filter("_crowded").drop("_crowded", "_block") for rows in flagged)
    return join_candidates(*small).unionByName(
        match_by_nearest_age(*large, block_keys, left_id, right_id, extra_cols)
    )


def match_by_nearest_age(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    left_id: str,
    right_id: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Match each left row to its best candidate, for blocks of any size.

    Left rows with the same block, title and age (a profile) get the same match, and only the
    lowest right id in a profile can be selected. Both tables are therefore aggregated to profiles
    before comparison, and the nearest age is adjacent in sort order. Each block's window holds
    one row per distinct title and age, however common the name is.
    """
    profile_keys = [*block_keys, "title", "age"]
    left_rows = left.select(*profile_keys, left_id)
    candidates = right.select(
        *profile_keys, F.struct(right_id, *extra_cols).alias("offer")
    )
    profiles = (
        left_rows.unionByName(candidates, allowMissingColumns=True)
        .dropna(subset=list(block_keys))
        .groupBy(*profile_keys)
        .agg(F.min("offer").alias("offer"), collect_salts(left_id))
    )
    compared = profiles.withColumn(
        "any_title", _nearest_age_candidate(block_keys, right_id)
    ).withColumn("same_title", _nearest_age_candidate([*block_keys, "title"], right_id))
    prefer_same_title = (
        F.col("title").isNotNull()
        & F.col("same_title.offer").isNotNull()
        & F.col("same_title.age_diff").eqNullSafe(F.col("any_title.age_diff"))
    )
    best_candidate = F.when(prefer_same_title, F.col("same_title.offer")).otherwise(
        F.col("any_title.offer")
    )
    profile_matches = compared.select(
        *profile_keys,
        "_salts",
        *(best_candidate[name].alias(name) for name in (right_id, *extra_cols)),
        "any_title.age_diff",
        flag(prefer_same_title).alias("title_match_flag"),
    )
    return join_group_summary(left, profile_matches, profile_keys, left_id).fillna(
        {"title_match_flag": 0}
    )


def _nearest_age_candidate(partition_keys: Sequence[str], right_id: str) -> Column:
    """Return an (``age_diff``, ``offer``) struct for the nearest-age candidate in the window.

    If no age difference can be computed, all candidates tie and the lowest id is selected.
    """
    age, candidate = F.col("age"), F.col("offer")
    window = Window.partitionBy(*partition_keys)

    def nearest_preceding(sort_col: Column) -> Column:
        ranked_candidate = F.when(
            candidate.isNotNull() & age.isNotNull(),
            F.struct(
                (-sort_col).alias("behind"),
                candidate[right_id].alias("id"),
                age,
                candidate,
            ),
        )
        nearest = F.min(ranked_candidate).over(window.orderBy(sort_col))
        age_diff = absolute_difference(age, nearest["age"])
        result = F.struct(age_diff.alias("age_diff"), nearest["offer"].alias("offer"))
        return F.when(age_diff.isNotNull(), result)

    fallback = F.struct(
        F.lit(None).cast("long").alias("age_diff"),
        F.min(candidate).over(window).alias("offer"),
    )
    younger = nearest_preceding(age.cast("long"))
    older = nearest_preceding(-age.cast("long"))
    return F.coalesce(F.least(younger, older), fallback)
