"""Ingestion of source CSV files, stored HTML pages and the postcode lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass import preset
from canvass.plans import lookup
from canvass.plans.ingest import ingest_files
from canvass.queries.inputs import (
    resolve_output_path,
    load_table,
    load_table_for_parsing,
)
from canvass.sources import storage
from canvass.sources.html_tables import extract_html_table
from canvass.sources.schemas import CAMPAIGN, MORTGAGE, Feed


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, output: str | None
) -> DataFrame:
    files = load_table(spark, data_dir, "csv_files")
    lines = load_table(spark, data_dir, "csv_lines")
    return ingest_files(
        files, lines, feed, resolve_output_path(spark, output)
    ).every_line()


def ingest_mortgage_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each mortgage file once and return every line as a typed row with its status."""
    return _ingest(spark, data_dir, MORTGAGE, output)


def ingest_campaign_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each campaign file once and return every line as a typed row with its status."""
    return _ingest(spark, data_dir, CAMPAIGN, output)


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the district table's cells and their column names from each stored page."""
    pages = load_table_for_parsing(spark, data_dir, "postcode_pages")
    return extract_html_table(
        pages, "html", preset.LOOKUP_TABLE_CLASS, keep=["page_id"]
    )


def build_postcode_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the lookup of town/area pairs from the latest usable pages."""
    pairs = lookup.build_postcode_lookup(load_table(spark, data_dir, "postcode_pages"))
    return storage.write_table(pairs, resolve_output_path(spark, output))


def refresh_postcode_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the pages' town/area pairs into the current lookup and count customers per pair."""
    lookup_df = load_table(spark, data_dir, "post_towns")
    pages = load_table(spark, data_dir, "postcode_pages")
    merged = lookup.refresh_postcode_lookup(
        lookup_df, pages, resolve_output_path(spark, output)
    )
    return lookup.with_customer_counts(merged, load_table(spark, data_dir, "mortgage"))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customer towns have no lookup match and which fan out to multiple matches."""
    mortgage = load_table(spark, data_dir, "mortgage")
    lookup_df = load_table(spark, data_dir, "post_towns")
    return lookup.lookup_coverage(mortgage, lookup_df)
