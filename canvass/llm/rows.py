"""Row keys for documents, and helpers for joining and resampling keyed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.joins import lookup_join
from canvass.operators.sizing import broadcast_if_small
from canvass.workspace import materialize

_MAX_COPIES_PER_ROW = 4096


def row_key(*content_cols: Column) -> Column:
    """Build a composite row key that tolerates duplicate and null IDs.

    Keys sort by ``doc_id``, nulls last. Rows with the same ID and ``content_cols`` share a key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols).alias("content_hash"),
    ).alias("row_key")


def join_on_skewed_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on a possibly skewed ``key``, salting by ``df.row_key``."""
    salted_df = df.withColumn("_spread", F.xxhash64("row_key"))
    return lookup_join(salted_df, lookup_df, [key], "_spread", how).drop("_spread")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times in ``count_col``, adding a zero-based ``copy_no``."""
    chunk_starts = F.sequence(
        F.lit(0), F.col(count_col) - 1, F.lit(_MAX_COPIES_PER_ROW)
    )
    chunk_end = F.least(F.col("_first") + _MAX_COPIES_PER_ROW, F.col(count_col)) - 1
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("_first", F.explode(chunk_starts))
        .withColumn("copy_no", F.explode(F.sequence("_first", chunk_end)))
        .drop("_first", count_col)
    )


def resample(docs: DataFrame, key: Column, plan: DataFrame) -> DataFrame:
    """Drop or repeat rows of ``docs`` according to ``plan``, preserving all columns.

    ``plan`` holds the current (``present``) and target (``wanted``) row counts per ``row_key``.
    Only keys whose counts differ are joined, so text is not shuffled as long as those keys are few
    enough to broadcast.
    """
    changes_df = materialize(
        plan.select("row_key", "present", "wanted").filter(
            F.col("present") != F.col("wanted")
        )
    )
    joined_df = docs.select(F.struct("*").alias("row"), key).join(
        broadcast_if_small(changes_df), "row_key", "left"
    )
    has_remainder = F.coalesce(F.col("wanted") % F.col("present") != 0, F.lit(False))
    num_copies = F.coalesce(F.expr("wanted div present"), F.lit(1))
    with_counts = joined_df.filter(~has_remainder).select(
        "row", num_copies.alias("times")
    )
    if not changes_df.filter(has_remainder).isEmpty():
        # Rows that share a key are indistinguishable, so replicate one representative per key.
        grouped = joined_df.filter(has_remainder).groupBy("row_key", "wanted")
        representative = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        with_counts = with_counts.union(
            grouped.agg(representative).select("row", "wanted")
        )
    return repeat_rows(with_counts, "times").select("row.*")
