"""One-to-one matching for skewed name keys that have too many rows for a single task.

Each name is matched one tier at a time, where a *tier* is a combination of age difference and
title match flag. Within a tier, left rows are matched greedily in id order against queues of
equivalent right rows, so queue offsets can be derived from row counts. The left rows are ranked
and split into windows, which are matched in parallel against their estimated queue slices.

When each person has a single row and a single queue, the initial estimate is exact and rows are
paired by rank. Otherwise, each iteration corrects the offsets and tells the next one when a person
was matched in another window. An iteration fixes at least the earliest incorrect window, and only
that one in the worst case. At convergence, the result equals that of sequential greedy matching.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.assignment_steps import (
    PASSED_SCHEMA,
    correct_starts,
    deal_window,
)
from canvass.operators.joins import lookup_join
from canvass.operators.linkage import (
    deduplicate_by_key,
    match_quality_order,
    match_by_nearest_age,
)
from canvass.operators.ranking import number_rows
from canvass.workspace import materialize

_TIER_COLUMNS = ["age_diff", "title_match_flag"]
_WINDOW = ["circle", "window"]
_SLICE = ["circle", "window", "profile"]
# Fraction of a task used by a window's left rows, leaving room for slices of several queues.
_WINDOW_FRACTION = 0.25


def match_best_tier(
    records: DataFrame, name: Sequence[str], task_rows: int
) -> DataFrame:
    """Return the matched pairs and their persons from each name's best non-empty tier."""
    tiered = lookup_join(
        records, _find_best_tiers(records, name), name, "row_id", "inner"
    )
    window = F.expr(f"(row_no - 1) div {math.ceil(task_rows * _WINDOW_FRACTION)}")
    members = materialize(_rank_tier_members(tiered, name).withColumn("window", window))
    plan = _correct_slice_starts(_estimate_slices(members))
    exclusions = None
    while True:
        consumed = _attempt(members, plan, exclusions)
        plan = _correct_slice_starts(_with_slice_usage(plan, consumed))
        previous = exclusions
        exclusions = _find_matched_elsewhere(members, consumed)
        is_exhausted = F.col("passed") == F.col("length")
        if plan.filter(F.col("has_moved") | is_exhausted).isEmpty() and _have_same_rows(
            previous, exclusions
        ):
            return consumed.dropna(subset="left_id")
        plan = plan.withColumn(
            "length", F.col("length") * F.when(is_exhausted, 2).otherwise(1)
        )


def _find_best_tiers(records: DataFrame, name: Sequence[str]) -> DataFrame:
    block_keys = [*name, "area"]
    profiles = records.groupBy(*block_keys, "title", "age", "is_left").agg(
        F.min("row_id").alias("id")
    )
    left_profiles = profiles.filter("is_left").withColumnRenamed("id", "left_id")
    candidates = match_by_nearest_age(
        left_profiles, profiles.filter(~F.col("is_left")), block_keys, "left_id", "id"
    )
    return materialize(
        deduplicate_by_key(
            candidates.select(*name, *_TIER_COLUMNS), name, match_quality_order()
        )
    )


def _rank_tier_members(tiered: DataFrame, name: Sequence[str]) -> DataFrame:
    """Rank the rows that have a candidate match in their name's tier.

    Candidates share a blocking key (``lane``). Better tiers are already exhausted, so the key need
    not exclude their pairs. Lanes form independent groups (``circle``), and no row spans two
    groups. Left rows are ranked within their group, and right rows within their queue.
    """
    is_left = F.col("is_left")
    age = F.col("age").cast("long")
    age_diff = F.col("age_diff")
    title = F.when(F.col("title_match_flag") == 1, F.col("title"))
    ages = F.when(
        is_left & (age_diff > 0), F.array(age - age_diff, age + age_diff)
    ).when(age_diff >= 0, F.array(age))
    right_age = F.col("right_age")
    group_key = F.struct(
        *name,
        title,
        F.when(age_diff > 0, F.pmod(right_age, 2 * age_diff)).otherwise(right_age),
    )
    keyed = (
        tiered.filter(age_diff.isNull() | age.isNotNull())
        .filter((F.col("title_match_flag") == 0) | title.isNotNull())
        .withColumn("right_age", F.explode_outer(ages))
        .withColumns(
            {
                "circle": F.to_json(group_key),
                "lane": F.to_json(F.struct("area", right_age)),
            }
        )
    )
    key_sides = keyed.groupBy("circle", "lane").agg(
        (F.min(is_left) != F.max(is_left)).alias("both")
    )
    shared_keys = materialize(key_sides.filter("both"))
    rows = (
        lookup_join(keyed, shared_keys, ["circle", "lane"], "row_id", "left_semi")
        .groupBy("circle", "is_left", "row_id", "person", *_TIER_COLUMNS)
        .agg(F.sort_array(F.collect_set("lane")).alias("lanes"))
        .withColumn("profile", F.to_json(F.struct("is_left", "lanes")))
        .withColumn("queue", F.when(~is_left, F.col("profile")))
    )
    return number_rows(rows, ["circle", "queue"], ["row_id"]).drop("queue")


def _estimate_slices(members: DataFrame) -> DataFrame:
    """Estimate a slice per window and queue, splitting a lane's demand by weighted queue size."""
    exploded = members.withColumns(
        {"lane": F.explode("lanes"), "weight": 1 / F.size("lanes")}
    )
    demand = (
        exploded.filter("is_left")
        .groupBy(*_WINDOW, "lane")
        .agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
    )
    size = F.col("group_rows")
    weighted_size = size * F.col("weight")
    share = weighted_size / F.sum(weighted_size).over(
        Window.partitionBy("circle", "lane")
    )
    supply = exploded.filter(~F.col("is_left") & (F.col("row_no") == 1)).select(
        "circle", "lane", "profile", size.alias("size"), share.alias("share")
    )
    slices = demand.join(supply, ["circle", "lane"]).groupBy(*_SLICE, "size")
    return slices.agg(
        F.lit(0).cast("long").alias("start"),
        (F.sum("rows") + 1).alias("length"),
        F.round(F.sum(F.col("weight") * F.col("share"))).cast("long").alias("passed"),
        F.array().cast("array<string>").alias("choosers"),
    )


def _with_slice_usage(plan: DataFrame, passed: DataFrame) -> DataFrame:
    """Add each slice's consumed row count (``passed``) and its consumers (``choosers``)."""
    usage = passed.groupBy(*_SLICE).agg(
        F.count("*").alias("passed"), F.collect_set("chooser").alias("choosers")
    )
    slices = plan.select(*_SLICE, "size", "start", "length").join(usage, _SLICE, "left")
    return slices.fillna({"passed": 0}).withColumn(
        "choosers", F.coalesce("choosers", F.array())
    )


def _correct_slice_starts(slices: DataFrame) -> DataFrame:
    flagged = slices.withColumn("has_moved", F.lit(False))
    return materialize(
        flagged.groupBy("circle").applyInArrow(correct_starts, flagged.schema)
    )


def _attempt(
    members: DataFrame, plan: DataFrame, leavers: DataFrame | None
) -> DataFrame:
    # An explicit count stops Spark from coalescing partitions, as slices explode into many rows.
    num_partitions = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_numbers = F.sequence(
        F.col("start") + 1, F.least(F.col("start") + F.col("length"), "size")
    )
    active_slices = plan.filter(F.col("start") < F.col("size")).repartition(
        num_partitions, *_SLICE
    )
    positions = active_slices.select(*_SLICE, F.explode(row_numbers).alias("row_no"))
    right_rows = members.drop("window").join(positions, ["circle", "profile", "row_no"])
    rows = members.filter("is_left").unionByName(right_rows)
    if leavers is None:
        rows = rows.withColumn("leaves_at", F.lit(None).cast("long"))
    else:
        excluded_at = F.when(F.col("matched_in") != F.struct(*_WINDOW), F.col("turn"))
        rows = rows.join(leavers, ["person", "row_id"], "left").withColumn(
            "leaves_at", excluded_at
        )
    return materialize(rows.groupBy(*_WINDOW).applyInArrow(deal_window, PASSED_SCHEMA))


def _find_matched_elsewhere(members: DataFrame, passed: DataFrame) -> DataFrame:
    """Return rows whose person was first matched through another row.

    ``turn`` is the left id of that match, and ``matched_in`` is its window.
    """
    matches = passed.dropna(subset="left_id").select(
        F.expr(
            "stack(2, left_person, left_id, right_person, right_id) AS (person, through)"
        ),
        F.col("left_id").alias("turn"),
        F.struct(*_WINDOW).alias("matched_in"),
    )
    first_matches = deduplicate_by_key(matches, ["person"], ["turn"])
    rows = members.select("person", "row_id").join(first_matches, "person")
    return materialize(rows.filter(F.col("row_id") != F.col("through")).drop("through"))


def _have_same_rows(previous: DataFrame | None, current: DataFrame) -> bool:
    """Check whether two DataFrames of distinct rows are equal, treating None as empty."""
    combined = current if previous is None else current.unionByName(previous)
    return (
        combined.groupBy(*current.columns).count().filter(F.col("count") == 1).isEmpty()
    )
