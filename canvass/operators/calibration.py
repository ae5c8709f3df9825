"""Probability calibration using isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.frames import union_all
from canvass.operators.ranking import RANGE_COL, SortedRanges

# Number of adjacent tasks whose pools are merged by one task at the next level of the tree reduction.
FAN_IN = 32

_POOL_AGGREGATIONS = {
    "row_count": np.add,
    "responders": np.add,
    "last_range": np.maximum,
}


def find_pool_starts(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the start index of each pool in the isotonic fit of points sorted by ascending score.

    Vectorised passes merge runs of adjacent pools with non-increasing rates until a pass removes
    10% of the pools or fewer. A single sequential pass then merges the remaining violators.
    """
    starts = np.arange(len(counts))
    prev_num_pools = np.inf
    while 0 < len(starts) < 0.9 * prev_num_pools:
        prev_num_pools = len(starts)
        run_starts = np.flatnonzero(np.diff(positives / counts, prepend=-1) > 0)
        counts = np.add.reduceat(counts, run_starts)
        positives = np.add.reduceat(positives, run_starts)
        starts = starts[run_starts]
    pools: list[tuple[int, int, int]] = []
    for start, count, num_positives in zip(
        starts.tolist(), counts.tolist(), positives.tolist()
    ):
        while pools and pools[-1][2] * count >= num_positives * pools[-1][1]:
            start, prev_count, prev_positives = pools.pop()
            count = count + prev_count
            num_positives = num_positives + prev_positives
        pools.append((start, count, num_positives))
    return np.array([start for start, *_ in pools], np.intp)


def isotonic_fit(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, ``responders`` and the exact isotonic fit ``calibrated`` per distinct score.

    Adjacent violators can be pooled in any order, so each sorted score range is pooled independently
    and the results are merged by tree reduction. Pool rates are distinct fractions, so n rows yield
    O(n^(2/3)) pools in the worst case, and usually only a few.
    """
    points = df.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.count("*").alias("row_count"), F.sum(label_col).alias("responders")
    )
    ranges = SortedRanges.cut(points, group_cols, ["score"])
    pools = _pool_adjacent_violators(_pool_non_increasing_runs(ranges), group_cols, 1)
    span = 1
    while span < ranges.range_count:
        span *= FAN_IN
        pools = _pool_adjacent_violators(pools, group_cols, span)
    # Emit a marker row with each final pool's minimum score in every range that the pool overlaps.
    markers = pools.select(
        *group_cols,
        F.explode(F.sequence("first_range", "last_range")).alias(RANGE_COL),
        "score",
        (F.col("responders") / F.col("row_count")).alias("rate"),
    )
    return (
        ranges.place(union_all([ranges.rows, markers]))
        .withColumn("calibrated", F.max("rate").over(ranges.within))
        .filter(F.col("rate").isNull())
        .drop(RANGE_COL, "rate")
    )


def _pool_non_increasing_runs(ranges: SortedRanges) -> DataFrame:
    """Build the initial pools in the JVM by merging runs of points with non-increasing rates."""
    rate = F.col("responders") / F.col("row_count")
    is_run_start = F.coalesce(rate > F.lag(rate).over(ranges.within), F.lit(True))
    with_starts = ranges.place(ranges.rows).withColumn(
        "start", F.when(is_run_start, F.col("score"))
    )
    runs = with_starts.withColumn("score", F.max("start").over(ranges.within))
    pools = runs.groupBy(*ranges.keys, RANGE_COL, "score").agg(
        F.sum("row_count").alias("row_count"), F.sum("responders").alias("responders")
    )
    return pools.withColumn("last_range", F.col(RANGE_COL)).withColumnRenamed(
        RANGE_COL, "first_range"
    )


def _pool_adjacent_violators(
    pools: DataFrame, group_cols: Sequence[str], span: int
) -> DataFrame:
    """Pool adjacent violators within every ``span`` consecutive ranges of a group."""

    def merge_pools(group: pa.Table) -> pa.Table:
        group = group.sort_by("score")
        starts = find_pool_starts(
            group["row_count"].to_numpy(), group["responders"].to_numpy()
        )
        merged = dict(zip(group.column_names, group.take(starts).columns))
        for name, ufunc in _POOL_AGGREGATIONS.items():
            merged[name] = ufunc.reduceat(group[name].to_numpy(), starts)
        return pa.table(merged)

    bucketed = pools.withColumn("span", F.expr(f"first_range div {span}"))
    return bucketed.groupBy(*group_cols, "span").applyInArrow(
        merge_pools, bucketed.schema
    )
