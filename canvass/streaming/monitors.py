"""Streaming aggregations for monitoring.

No watermark is set, because late data must never be dropped. The aggregations need one state row
per day, week or file; only reply deduplication keeps per-row state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass import preset
from canvass.operators.evaluation import predicted
from canvass.operators.frames import union_all
from canvass.plans.model_review import filter_valid_scores
from canvass.sources.deliveries import BAD_NUMBER, BAD_SHAPE, BLANK, OK, parse_lines
from canvass.sources.keyed_table import KeyedTable
from canvass.sources.schemas import FEEDS
from canvass.streaming.runner import (
    run_available_now,
    maintain_aggregate,
    create_empty_batch,
)
from canvass.workspace import materialize


def count_replies(replies: DataFrame, output: str) -> DataFrame:
    """Maintain daily reply counts and response rates, deduplicating by reply id."""
    response = F.col(preset.RESPONSE)
    yes_count = F.count_if(response == preset.YES)
    no_count = F.count_if(response == preset.NO)
    daily_metrics = (
        replies.select("reply_id", F.to_date("replied_at").alias("reply_day"), response)
        .dropDuplicates(["reply_id"])
        .groupBy("reply_day")
        .agg(
            F.count("*").alias("replies"),
            yes_count.alias("yes_replies"),
            no_count.alias("no_replies"),
            F.try_divide(yes_count, yes_count + no_count).alias("response_rate"),
        )
    )
    return maintain_aggregate(daily_metrics, ["reply_day"], output, state_on_disk=True)


def monitor_scores(score_log: DataFrame, output: str) -> DataFrame:
    """Maintain weekly volume, targeting and accuracy metrics per run. Weeks start on Monday."""
    day = F.to_date("scored_at")
    prediction = predicted(F.col("score"))
    is_correct = F.when(
        F.col("outcome").isin(0, 1), (prediction == F.col("outcome")).cast("int")
    )
    weekly_metrics = (
        filter_valid_scores(score_log)
        .groupBy("run_name", F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(
            F.count("*").alias("scored"),
            F.sum(prediction).alias("targeted"),
            F.avg("score").alias("mean_score"),
            F.count(is_correct).alias("labelled"),
            F.avg(is_correct).alias("accuracy"),
        )
    )
    return maintain_aggregate(weekly_metrics, ["run_name", "week_start"], output)


def line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by parse status."""
    status_df = union_all(
        parse_lines(files, lines, feed).select(
            "file_id", F.lit(feed.name).alias("feed"), "status"
        )
        for feed in FEEDS
    )
    status_counts = (
        F.count_if(F.col("status") == status).alias(f"{status}_lines")
        for status in (BLANK, OK, BAD_SHAPE, BAD_NUMBER)
    )
    return status_df.groupBy("file_id", "feed").agg(
        F.count("*").alias("line_count"), *status_counts
    )


def count_line_quality(files: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Add each batch's valid, blank and malformed line counts to the stored per-file totals."""
    spark = files.sparkSession
    table = KeyedTable(spark, f"{output}/table", ["file_id"])

    def add_counts(batch: DataFrame, tag: str) -> None:
        counts = line_counts(files, batch)
        if table.tags():
            counts = materialize(counts)
            existing_counts = table.read().join(counts, "file_id", "left_semi")
            sums = (F.sum(name).alias(name) for name in counts.columns[2:])
            counts = (
                counts.unionByName(existing_counts)
                .groupBy("file_id", "feed")
                .agg(*sums)
            )
        table.apply(tag, counts)

    run_available_now(lines, output, add_counts)
    return (
        table.read() if table.tags() else line_counts(files, create_empty_batch(lines))
    )
