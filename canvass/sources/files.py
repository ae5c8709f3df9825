"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage backend that Spark can read.
"""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted glob matches under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
