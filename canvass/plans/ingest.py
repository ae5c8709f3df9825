"""Exactly-once ingestion of delivered CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canvass.functions.csv_text import TOO_MANY_FIELDS
from canvass.operators.frames import suffix_columns, union_all
from canvass.sources import storage
from canvass.sources.deliveries import OK, parse_lines
from canvass.sources.files import glob_paths
from canvass.sources.records import assemble_records, number_lines
from canvass.sources.schemas import FEEDS, Feed
from canvass.workspace import materialize

LINE_COLUMNS = ("line_id", "file_id", "line_no", "raw_line", "status")
ROWS, QUARANTINE = "rows", "quarantine"


@dataclass(frozen=True)
class LoadedFeed:
    """All lines ingested so far: valid ``rows``, and invalid ones in ``quarantine`` as raw text."""

    feed: Feed
    rows: DataFrame
    quarantine: DataFrame

    def every_line(self) -> DataFrame:
        return self.rows.unionByName(self.quarantine).drop("line_no", "raw_line")

    def as_customer_file(self) -> DataFrame:
        """Return the valid rows in the feed's table schema, using the line id as the row id."""
        columns = (
            F.col(name + self.feed.suffix).alias(name)
            for name in self.feed.columns.names
        )
        return self.rows.select(
            F.col("line_id").alias(self.feed.row_id), "file_id", *columns
        )


def ingest_files(
    files: DataFrame, lines: DataFrame, feed: Feed, path: str
) -> LoadedFeed:
    """Incrementally load the feed's files that are not yet stored at ``path``.

    Each load atomically commits its rows, quarantined lines and file manifest. A failed load
    therefore leaves the table unchanged, and reruns are idempotent.
    """
    spark = files.sparkSession
    new_files = files.filter(F.col("feed") == feed.name)
    if versions := storage.list_versions(spark, path):
        loaded_files = spark.read.parquet(
            *(f"{version.path}/files" for version in versions)
        )
        new_files = new_files.join(loaded_files, "file_id", "left_anti")

    is_valid = F.col("status") == OK
    parsed = parse_lines(new_files, lines.filter(F.col("raw_line") != ""), feed)
    records = suffix_columns(parsed, feed.suffix, keep=LINE_COLUMNS).withColumn(
        "raw_line", F.when(~is_valid, F.col("raw_line"))
    )
    if not new_files.isEmpty():
        with storage.publishing(spark, path) as version_dir:
            classified = records.withColumn(
                "part", F.when(is_valid, ROWS).otherwise(QUARANTINE)
            )
            classified.write.partitionBy("part").parquet(f"{version_dir}/lines")
            new_files.write.parquet(f"{version_dir}/files")
    rows, quarantine = (
        _read_load_output(spark, path, partition, records.schema)
        for partition in (ROWS, QUARANTINE)
    )
    return LoadedFeed(feed, rows, quarantine)


def _read_load_output(
    spark: SparkSession, path: str, partition: str, schema: StructType
) -> DataFrame:
    versions = storage.list_versions(spark, path)
    partition_dirs = [
        directory
        for version in versions
        for directory in glob_paths(spark, version.path, f"lines/part={partition}")
    ]
    return spark.read.schema(schema).parquet(*partition_dirs)


def ingest_records(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load CSV files whose quoted fields may span lines, and return every record with its status.

    Each delivery is read from ``<input_dir>/feed=<name>/file_id=<id>``, as one file or as part
    files in name order. The first line is the header, and LF is the only line separator. Valid
    records are written to ``<output_dir>/<feed>`` with all their columns, and invalid records to
    ``quarantine`` as raw text.
    With ``strict``, a record with too many fields raises ValueError before anything is written.
    """
    raw_lines = spark.read.schema("value string, feed string, file_id long").text(
        input_dir, lineSep="\n"
    )
    lines = number_lines(raw_lines, ["feed", "file_id"])
    headers = lines.filter(F.col("line_no") == 1).withColumnRenamed(
        "text", "header_line"
    )
    assembled = assemble_records(
        lines.filter(F.col("line_no") > 1), ["feed", "file_id"]
    )
    records = materialize(
        assembled.withColumn("line_id", F.xxhash64("file_id", "line_no"))
    )

    def parse_feed(feed: Feed) -> DataFrame:
        parsed = parse_lines(headers, records, feed, name_faults=True)
        suffixed = suffix_columns(
            parsed, feed.suffix, keep=[*records.columns, "status"]
        )
        return materialize(
            suffixed.drop("line_id").withColumnRenamed("line_no", "start_line")
        )

    feeds = {feed.name: parse_feed(feed) for feed in FEEDS}
    is_valid = F.col("status") == OK
    quarantine_cols = [
        "feed",
        "file_id",
        "start_line",
        "line_span",
        "status",
        "raw_line",
    ]
    rejected = union_all(
        rows.filter(~is_valid).select(*quarantine_cols) for rows in feeds.values()
    )
    extra_field_rows = rejected.filter(F.col("status") == TOO_MANY_FIELDS)
    if strict and (
        first_error := extra_field_rows.orderBy("file_id", "start_line").first()
    ):
        raise ValueError(
            f"File {first_error.file_id}, line {first_error.start_line}: too many fields"
        )
    tables = {
        name: rows.filter(is_valid).drop("raw_line") for name, rows in feeds.items()
    }
    return union_all(
        storage.write_tables({**tables, QUARANTINE: rejected}, output_dir).values()
    )
