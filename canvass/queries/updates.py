"""Streaming and incremental jobs. Rerunning with the same ``output`` resumes from saved state."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import refresh, replies
from canvass.preset import AS_OF
from canvass.queries.inputs import (
    load_current_model,
    load_customer_files,
    resolve_output_path,
    load_table,
)
from canvass.sources.tables import Tables
from canvass.streaming import customers, monitors


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir).stream(name)


def stream_mortgage_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streaming mortgage rows, keeping the latest record for each customer."""
    stream_df = _read_stream(spark, data_dir, "mortgage")
    return customers.upsert_customers(
        stream_df, resolve_output_path(spark, output)
    ).select(
        "mortgage_id", "full_name", "birth_date", "town", "salary_band", "rows_seen"
    )


def stream_score_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Score streaming mortgage rows, linking them to the static campaign table."""
    stream_df = _read_stream(spark, data_dir, "mortgage")
    files = replace(load_customer_files(spark, data_dir, as_of), mortgage=stream_df)
    model = load_current_model(spark, data_dir)
    return customers.score_arrivals(files, model, resolve_output_path(spark, output))


def stream_link_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Update training links from the contact stream. New contacts can replace earlier matches."""
    stream_df = _read_stream(spark, data_dir, "campaign")
    files = replace(load_customer_files(spark, data_dir, as_of), campaign=stream_df)
    return customers.link_contacts(files, resolve_output_path(spark, output))


def stream_ingest_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid, blank and invalid lines per source file from the stream of CSV lines."""
    files = load_table(spark, data_dir, "csv_files")
    lines = _read_stream(spark, data_dir, "csv_lines")
    return monitors.count_line_quality(files, lines, resolve_output_path(spark, output))


def stream_reply_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily reply counts and response rate from a stream with duplicate and late events."""
    stream_df = _read_stream(spark, data_dir, "campaign_replies")
    return monitors.count_replies(stream_df, resolve_output_path(spark, output))


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each run's weekly volume, targeting and accuracy from the streaming score log."""
    score_log = _read_stream(spark, data_dir, "past_scores")
    return monitors.monitor_scores(score_log, resolve_output_path(spark, output))


def merge_late_replies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving replies into a stored copy of the campaign table."""
    campaign, late_replies = map(
        Tables(spark, data_dir).read, ("campaign", "campaign_replies")
    )
    return replies.merge_late_replies(
        campaign, late_replies, resolve_output_path(spark, output)
    )


def refresh_target_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Apply new rows to the stored scores and return target list additions and removals.

    ``since`` is the cutoff for new rows and defaults to the first day of the ``as_of`` month.
    """
    files = load_customer_files(spark, data_dir, as_of)
    model = load_current_model(spark, data_dir)
    cutoff = since or as_of.replace(day=1)
    return refresh.refresh_target_list(
        files, model, cutoff, resolve_output_path(spark, output)
    )
