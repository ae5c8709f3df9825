"""Ranks and running totals within groups of any size.

A window partitioned by group processes each group in a single task. This module instead range
partitions the table into ranges of similar size. Windows run within each range, and a small table
propagates totals across range boundaries. At most one group spans each boundary, so that table
has at most two rows per range regardless of skew and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from canvass.operators.joins import null_safe_join
from canvass.workspace import materialize

RANGE_COL = "_range"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SortedRanges:
    """Range-partitioned rows, grouped by ``keys`` and sorted by ``order``, which must not tie.

    ``rows`` includes ``RANGE_COL``, and each range occupies its own partition. Spark only knows
    this when ``is_placed`` is true, because materializing loses the partitioning metadata.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    rows: DataFrame
    range_count: int
    is_placed: bool = False

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> SortedRanges:
        """Range partition ``df`` and materialize it so the sampled boundaries stay fixed."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            RANGE_COL, F.spark_partition_id()
        )
        rows = materialize(partitioned)
        return cls(keys, order, rows, max(1, rows.rdd.getNumPartitions()))

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition by range id, so a window does not hash several ranges into one task."""
        return rows.repartitionById(self.range_count, RANGE_COL)

    @property
    def within(self) -> WindowSpec:
        """Ordered window over the rows of one group within one range."""
        return Window.partitionBy(*self.keys, RANGE_COL).orderBy(*self.order)

    def running_totals(self, counts: Mapping[str, Column]) -> DataFrame:
        """Add inclusive running sum ``<name>_so_far`` and group sum ``<name>_total`` per count."""
        frames = {"so_far": _CUMULATIVE_FRAME, "total": _UNBOUNDED_FRAME}
        local_windows = {
            suffix: self.within.rowsBetween(*frame) for suffix, frame in frames.items()
        }
        cross_range_windows = {
            suffix: self._across.rowsBetween(*frame) for suffix, frame in frames.items()
        }
        local_sums, offsets = {}, {}
        for (name, count), suffix in product(counts.items(), frames):
            local_sums[f"{name}_{suffix}"] = F.sum(count).over(local_windows[suffix])
            inclusive_sum = F.sum(name).over(cross_range_windows[suffix])
            offsets[f"{name}_{suffix}"] = inclusive_sum - F.col(name)
        range_totals = self.rows.groupBy(*self.keys, RANGE_COL).agg(
            *(F.sum(count).alias(name) for name, count in counts.items())
        )
        return (
            self._carry(self._placed.withColumns(local_sums), range_totals, offsets)
            .withColumns(
                {
                    col: F.col(col) + F.zeroifnull(F.col("_carried")[col])
                    for col in local_sums
                }
            )
            .drop("_carried", RANGE_COL)
        )

    def with_neighbours(self, value: Column) -> SortedRanges:
        """Add the lag (``before``) and lead (``after``) of a non-null ``value`` in each group."""
        windowed = self._placed.withColumns(
            {
                "before": F.lag(value).over(self.within),
                "after": F.lead(value).over(self.within),
            }
        )
        range_endpoints = windowed.groupBy(*self.keys, RANGE_COL).agg(
            F.max(F.when(F.col("before").isNull(), value)).alias("first"),
            F.max(F.when(F.col("after").isNull(), value)).alias("last"),
        )
        boundary_values = {
            "before": F.lag("last").over(self._across),
            "after": F.lead("first").over(self._across),
        }
        filled = (
            self._carry(windowed, range_endpoints, boundary_values)
            .withColumns(
                {
                    side: F.coalesce(side, F.col("_carried")[side])
                    for side in boundary_values
                }
            )
            .drop("_carried")
        )
        return replace(self, rows=filled, is_placed=True)

    @property
    def _placed(self) -> DataFrame:
        return self.rows if self.is_placed else self.place(self.rows)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(RANGE_COL)

    def _carry(
        self, rows: DataFrame, range_summaries: DataFrame, values: dict[str, Column]
    ) -> DataFrame:
        """Add ``values`` as a ``_carried`` struct to rows whose group spans multiple ranges."""
        spanning_groups = range_summaries.select(
            *self.keys,
            RANGE_COL,
            F.struct(*(value.alias(name) for name, value in values.items())).alias(
                "_carried"
            ),
            F.count("*")
            .over(self._across.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_pieces"),
        ).filter(F.col("_pieces") > 1)
        return null_safe_join(
            rows,
            F.broadcast(spanning_groups.drop("_pieces")),
            [*self.keys, RANGE_COL],
            "left",
        )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_so_far`` and ``<col>_total`` per group. ``order`` must have no ties."""
    return SortedRanges.cut(df, keys, order).running_totals(
        {name: F.col(name) for name in count_cols}
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_no`` and the group size ``group_rows``. ``order`` must have no ties."""
    numbered = SortedRanges.cut(df, keys, order).running_totals({"_rows": F.lit(1)})
    return numbered.withColumnsRenamed(
        {"_rows_so_far": "row_no", "_rows_total": "group_rows"}
    )


def top_k_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their 1-based rank, ``place``, as the first column.

    Only those rows pass through the single-partition window.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")
