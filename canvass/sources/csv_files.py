"""Readers for CSV files with a header row."""

from __future__ import annotations

import csv
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from canvass.functions.csv_text import (
    null_if_token,
    parse_value,
    row_structure_error,
    split_fields,
    unescape_field,
)
from canvass.operators.frames import with_columns_evaluated_once
from canvass.operators.ranking import number_rows
from canvass.sources import storage
from canvass.sources.records import assemble_records, number_lines, file_scan_order
from canvass.sources.schemas import Feed
from canvass.workspace import materialize


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    extra_nulls: Collection[str] = (),
    row_id: str | None = None,
    multi_line: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header, converting common null tokens to null.

    Columns are resolved by name. Columns missing from the files are omitted, and unparseable
    numbers become null. Without a schema, each column is inferred as the narrowest of bigint,
    double and string that fits all its values. ``row_id`` names an added column that numbers the
    rows in file order. Empty lines and repeated headers are skipped.

    Malformed records (invalid quoting or wrong field count) are never loaded. They fail the job
    or, if a ``quarantine`` path is given, are written there with their source file and error.

    Quoted fields may contain line breaks only with ``multi_line``. Files remain splittable, but
    their lines must be sorted and materialized, which costs a few shuffles.
    For deliveries whose headers differ, see ``deliveries``.
    """
    header = _read_common_header(spark, path)
    names = next(csv.reader([header]))
    records = _read_records(spark, path, multi_line).filter(
        ~F.col("raw_line").isin("", header)
    )
    split_df = with_columns_evaluated_once(
        records, fields=split_fields(F.col("raw_line"))
    )
    error = row_structure_error(F.col("fields"), len(names))
    if quarantine:
        rejected_df = split_df.select(
            "file", "raw_line", error.alias("status")
        ).dropna()
        storage.write_table(rejected_df, quarantine)
        valid_df = split_df.filter(error.isNull())
    else:
        message = F.format_string(
            "CSV record with %s in %s: %.200s", error, "file", "raw_line"
        )
        valid_df = split_df.filter(
            F.when(error.isNull(), True).otherwise(F.raise_error(message))
        )

    text_cols = {
        name: null_if_token(
            unescape_field(F.col("fields")[names.index(name)]), extra_nulls
        )
        for name in names
    }
    text_cols.pop(row_id, None)
    fields = schema or _infer_schema(
        valid_df.select(*text_cols.values()).toDF(*text_cols)
    )
    typed_cols = [
        parse_value(text_cols[f.name], f.dataType).alias(f.name)
        for f in fields
        if f.name in text_cols
    ]
    if row_id is None:
        return valid_df.select(*typed_cols)
    numbered_df = number_rows(
        valid_df.select(F.struct(*typed_cols).alias("row"), "place"), [], ["place"]
    )
    return materialize(numbered_df.select(F.col("row_no").alias(row_id), "row.*"))


def _read_common_header(spark: SparkSession, path: str) -> str:
    """Return the first non-empty line, which must be identical across all files."""
    first_splits = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    lines = first_splits.select("value", file_scan_order().alias("place"))
    first_lines = lines.groupBy("place.file_path").agg(
        F.min_by("value", "place").alias("header")
    )
    headers = [row.header for row in first_lines.select("header").distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(
            f"The files at {path} must share one header, but have {headers or 'none'}"
        )
    return headers[0]


def _read_records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Return each record's ``file``, ``raw_line`` and ``place`` (its sort key across all files)."""
    scan = spark.read.text(path, lineSep="\n" if multi_line else None)
    lines = scan.withColumn("file", F.col("_metadata.file_path"))
    if not multi_line:
        sort_key = file_scan_order().alias("place")
        return lines.select("file", F.col("value").alias("raw_line"), sort_key)
    records = assemble_records(number_lines(lines, ["file"]), ["file"], crlf=True)
    return records.select(
        "file", "raw_line", F.struct("file", "line_no").alias("place")
    )


def _infer_schema(df: DataFrame) -> StructType:
    """Infer types after null tokens are replaced; Spark's inference supports only one token."""
    candidates = (LongType(), DoubleType())
    columns = [df[f"`{name}`"] for name in df.columns]
    castable_flags = df.select(
        *(
            F.array(
                *(
                    F.count(parse_value(col, dtype)) == F.count(col)
                    for dtype in candidates
                )
            )
            for col in columns
        )
    ).first()
    dtypes = (
        next((t for t, ok in zip(candidates, flags) if ok), StringType())
        for flags in castable_flags
    )
    return StructType(
        [StructField(name, dtype) for name, dtype in zip(df.columns, dtypes)]
    )


def is_csv(path: str) -> bool:
    return path.lower().rstrip("/").endswith((".csv", ".csv.gz"))


def read_feed(
    spark: SparkSession, path: str, feed: Feed, multi_line: bool = False
) -> DataFrame:
    """Read a feed with its declared schema, as CSV for ``.csv`` or ``.csv.gz``, else as Parquet.

    Columns missing from the file are omitted so that ``quality.check_columns`` can detect them.
    """
    if is_csv(path):
        return read_csv(
            spark, path, feed.columns, feed.extra_nulls, feed.row_id, multi_line
        )
    actual_cols = spark.read.parquet(path).columns
    read_schema = StructType(
        [field for field in feed.schema if field.name in actual_cols]
    )
    return spark.read.schema(read_schema).parquet(path)
