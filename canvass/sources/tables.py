"""Read input tables, each a Parquet file or directory, with their declared schemas."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.preset import RESPONSE
from canvass.sources import files
from canvass.sources.csv_files import read_csv, read_feed
from canvass.sources.schemas import FEEDS, SCHEMAS, Feed

FILES_PER_BATCH = 10_000
# Declared columns that may be missing: the label (needed only for training) and load timestamps.
OPTIONAL_COLUMNS = {feed.name: {RESPONSE, feed.timestamp} for feed in FEEDS}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, raising ValueError if a required column is missing."""
    actual_cols = spark.read.parquet(path).columns
    _require_columns(actual_cols, table_name, path)
    missing_cols = set(SCHEMAS[table_name].names).difference(actual_cols)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path).drop(*missing_cols)


def _require_columns(actual_cols: Collection[str], table_name: str, path: str) -> None:
    """Raise ValueError for missing required columns, which Spark would silently read as null."""
    present_or_optional = {*actual_cols, *OPTIONAL_COLUMNS.get(table_name, ())}
    if missing := [
        name for name in SCHEMAS[table_name].names if name not in present_or_optional
    ]:
        raise ValueError(f"{path} lacks these columns: {', '.join(missing)}")


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``schemas.SCHEMAS``, stored as ``<folder>/<name>.parquet``.

    The two customer feeds may instead be CSV files with a header, named ``<folder>/<name>.csv``.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema; raise ValueError if it lacks a required column."""
        feed = next((feed for feed in FEEDS if feed.name == name), None)
        if feed and (csv_path := self._csv_path(feed)):
            df = read_feed(self.spark, csv_path, feed, multi_line=True)
            _require_columns(df.columns, name, csv_path)
        else:
            df = read_parquet(self.spark, self.path(name), name)
        if feed and feed.timestamp not in df.columns:
            return df.withColumn(feed.timestamp, F.lit(None).cast("timestamp_ntz"))
        return df

    def as_stored(self, feed: Feed) -> DataFrame:
        """Read a customer feed with the schema inferred from its files, for schema validation."""
        if csv_path := self._csv_path(feed):
            return read_csv(
                self.spark, csv_path, None, feed.extra_nulls, feed.row_id, True
            )
        return self.spark.read.parquet(self.path(feed.name))

    def _csv_path(self, feed: Feed) -> str | None:
        path = f"{self.folder}/{feed.name}.csv"
        return path if files.exists(self.spark, path) else None

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table's Parquet files as a stream, including files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        path = self.path(name)
        is_folder = files.is_folder(self.spark, path)
        if not is_folder or files.glob_paths(self.spark, path, "*.parquet"):
            _require_columns(self.spark.read.parquet(path).columns, name, path)
        if not is_folder:
            # The file stream source rejects a single-file path, but accepts a glob matching it.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
