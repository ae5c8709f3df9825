"""Skew-resistant equi-joins.

Rows are salted by id to spread hot keys across many tasks. The other side is replicated only for
the salts that each key actually uses, so a rare key costs one copy and hot keys need not be known
in advance.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.sizing import fits_broadcast
from canvass.workspace import materialize

NUM_SALTS = 1024
TILE_ROWS = 1000


def salt(row_id: str) -> Column:
    """Compute a row's salt; null for a null id, so that ``collect_salts`` skips the row."""
    return F.when(F.col(row_id).isNotNull(), F.pmod(F.hash(row_id), F.lit(NUM_SALTS)))


def collect_salts(row_id: str) -> Column:
    """Collect a group's distinct salts (at most ``NUM_SALTS``) for ``join_group_summary``."""
    return F.collect_set(salt(row_id)).alias("_salts")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to its group's summary with a salted, null-safe join.

    ``summary`` must come from grouping ``df`` by ``keys`` with ``collect_salts(row_id)``.
    """
    replicated = summary.withColumn("_salt", F.explode("_salts")).drop("_salts")
    salted = df.withColumn("_salt", salt(row_id))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join with salting to a lookup of any size with few rows per key; null keys never match."""
    salts_by_key = df.groupBy(*keys).agg(collect_salts(row_id))
    return join_group_summary(
        df, salts_by_key.join(lookup, list(keys)), keys, row_id, how
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Equi-join to a lookup table, returning one row per matching lookup row.

    Uses a broadcast join if the lookup is small enough, and a salted join otherwise.
    The lookup is read twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, row_id, how)


def nullable_key_join(
    left: DataFrame, right: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join on an often-null key, distributing null-key rows by ``row_id`` to avoid skew."""
    condition = F.coalesce(F.col(key), F.col(row_id)) == F.col("_other_id")
    joined = left.join(
        right.withColumnRenamed(key, "_other_id"),
        condition & F.col(key).isNotNull(),
        "left",
    )
    return joined.drop("_other_id")


def with_block_hash(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``_block``, a hash of the join key that is cheaper to count and sort by."""
    return df.withColumn("_block", F.xxhash64(*on))


def find_large_blocks(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """Return ``_block``, ``left_rows`` and ``right_rows`` for blocks over ``threshold`` total rows.

    A hash collision can only make a small block look large, which does not affect join results.
    """
    combined = left.select("_block", F.lit(True).alias("is_left")).union(
        right.select("_block", F.lit(False))
    )
    block_sizes = combined.groupBy("_block").agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    return materialize(
        block_sizes.filter(F.col("left_rows") + F.col("right_rows") > threshold)
    )


def candidate_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    how: Literal["inner", "left"] = "inner",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many join, for reports that need every candidate pair.

    Large blocks of equal keys are split into tiles of about ``tile_rows`` rows per side to balance
    the output across tasks. Both inputs are read multiple times.
    To select one match per row, use ``linkage.nearest_match``, which scales linearly.
    """
    if how == "left":
        pairs = candidate_join(left, right, on, left_id, right_id, "inner", tile_rows)
        unmatched = salted_join(
            left, right.select(*on).distinct(), on, left_id, "left_anti"
        )
        return pairs.unionByName(unmatched, allowMissingColumns=True)
    left, right = (
        with_block_hash(df.dropna(subset=list(on)), on) for df in (left, right)
    )
    large_blocks = find_large_blocks(left, right, tile_rows)
    tile_keys = ["_block", "_left_strip", "_right_strip"]
    # An explicit count stops Spark from coalescing partitions with small input but large output.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_buckets(side: str) -> Column:
        return F.greatest(F.ceil(F.col(f"{side}_rows") / tile_rows), F.lit(1))

    def partition_by_tile(
        df: DataFrame, row_id: str, side: str, other_side: str
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64(row_id), count_buckets(side)).alias(f"_{side}_strip")
        other_buckets = F.explode(
            F.sequence(F.lit(0), count_buckets(other_side) - 1)
        ).alias(f"_{other_side}_strip")
        with_sizes = lookup_join(df, large_blocks, ["_block"], row_id)
        replicated = with_sizes.select(*df.columns, bucket, other_buckets)
        return replicated.repartition(num_partitions, *tile_keys, *on)

    left_tiles = partition_by_tile(left, left_id, "left", "right")
    right_tiles = partition_by_tile(right, right_id, "right", "left")
    return left_tiles.join(right_tiles, [*tile_keys, *on]).drop(*tile_keys)
