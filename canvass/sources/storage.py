"""Versioned table storage with atomic commits.

Each write goes to a new version directory and becomes visible only once its commit marker exists.
Readers use the latest committed version, so they never see a partial write, and a failed job leaves
the previous version intact. This module never deletes data. Old versions of an overwritten table
may be expired at any time; an append-only table consists of all its versions.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from canvass.session import run_concurrently
from canvass.sources import files

_COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    """A table version, stored in a directory named ``v<number>`` or ``v<number>-<tag>``."""

    number: int
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> Version:
        number, _, tag = posixpath.basename(path).removeprefix("v").partition("-")
        return cls(int(number), tag, path)


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the committed versions, oldest first."""
    markers = files.glob_paths(spark, path, f"v[0-9]*/{_COMMIT_MARKER}")
    return sorted(Version.at(posixpath.dirname(marker)) for marker in markers)


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(list_versions(spark, path))


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"Nothing has been stored at {path}")
    return versions[-1].path


@contextmanager
def publishing(spark: SparkSession, path: str, tag: str = "") -> Iterator[str]:
    """Yield the directory of a new version, and commit it if the block succeeds.

    Concurrent writers to the same path are not supported.
    """
    version_numbers = [
        Version.at(folder).number for folder in files.glob_paths(spark, path, "v[0-9]*")
    ]
    folder = f"{path}/v{max(version_numbers, default=0) + 1:06d}" + (
        f"-{tag}" if tag else ""
    )
    yield folder
    files.create_marker(spark, f"{folder}/{_COMMIT_MARKER}")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory and return a DataFrame over the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write Parquet partitioned by a column, rebalancing skewed partitions across tasks."""
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    if not files.glob_paths(df.sparkSession, path, f"{partition_col}=*"):
        # An empty partitioned write produces no data files, so readers could not infer the schema.
        df.limit(0).write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` and return a DataFrame over the new version."""
    with publishing(df.sparkSession, path) as version_path:
        return write_parquet(df, version_path)


def write_tables(
    tables: Mapping[str, DataFrame], base_path: str
) -> dict[str, DataFrame]:
    """Run ``write_table`` concurrently for independent tables, each at ``<base_path>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{base_path}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that ``write_table`` committed at ``path``."""
    return spark.read.parquet(latest_version_path(spark, path))


def append_once(df: DataFrame, path: str, tag: str) -> None:
    """Append idempotently to the table at ``path``, skipping a tag that is already committed."""
    if all(version.tag != tag for version in list_versions(df.sparkSession, path)):
        with publishing(df.sparkSession, path, tag) as version_path:
            df.write.parquet(version_path)


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """Return all rows that ``append_once`` wrote to ``path``, or None if there are no commits."""
    version_paths = [version.path for version in list_versions(spark, path)]
    return spark.read.parquet(*version_paths) if version_paths else None
