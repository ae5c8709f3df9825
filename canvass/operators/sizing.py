"""Size-based heuristics for broadcasting, repartitioning and collecting DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 2**20

_COMPRESSION_FACTOR = 32
_MIN_ROW_BYTES = 32
_MIN_BYTES_PER_TASK = 2**17
_ROW_GROUP_BYTES = 2**27


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: file sizes for a scan, a large overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Measures the serialized rows unless the size estimate is clearly small enough or the row count
    is clearly too high.
    """
    estimated_bytes = estimate_size_bytes(df)
    if estimated_bytes * _COMPRESSION_FACTOR <= BROADCAST_BYTES:
        return True
    # Probing for one row past the limit reads no columns and stops early.
    max_rows = max(BROADCAST_BYTES // _MIN_ROW_BYTES, 0)
    if estimated_bytes > BROADCAST_BYTES and df.select().offset(max_rows).take(1):
        return False
    measured_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (measured_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise joins fall back to a shuffle."""
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_if_small(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a small DataFrame before expensive per-row work; leave a large one unchanged.

    A Parquet file with a single row group is read by one task, however many cores are idle.
    """
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions, row_id)
        if num_partitions > 1 and size_bytes < _ROW_GROUP_BYTES
        else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect fitted state to the driver, raising rather than truncating above ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"More than {max_rows} {description}: too many to hold in memory."
        )
    return table
