"""Schema validation and per-file audit reporting for the production scoring run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.models.model import ResponseModel
from canvass.operators.frames import union_all
from canvass.plans.scoring import SCORES, load_book, score_mortgage_book
from canvass.plans.validation import RESPONSE_COLUMNS
from canvass.sources import storage
from canvass.sources.deliveries import SCORING_STAGE, check_file_columns
from canvass.sources.schemas import CAMPAIGN, MORTGAGE

_COUNT_COLUMNS = ("line_count", "loaded_rows", "scored", "targeted")


def validate_and_score_files(
    files: DataFrame,
    lines: DataFrame,
    lookup: DataFrame,
    as_of: date,
    model: ResponseModel,
    output_dir: str,
) -> DataFrame:
    """Validate the columns of each scoring file, score the valid files and report on all of them.

    A missing column would be scored as all nulls, so the whole file is rejected and listed in
    ``<output_dir>/refused``. The report, also written to ``deliveries``, gives each file's line
    count, loaded row count, and the number of scored and targeted customers it contributed to.
    """
    scoring_files = files.filter(F.col("stage") == SCORING_STAGE)
    schema_checks = check_file_columns(scoring_files, RESPONSE_COLUMNS).select(
        "file_id",
        "feed",
        "missing_columns",
        (F.col("missing_columns") == "").alias("accepted"),
    )
    storage.write_table(
        schema_checks.filter(~F.col("accepted")).drop("accepted"),
        f"{output_dir}/refused",
    )
    valid_files = scoring_files.join(
        schema_checks.filter("accepted"), "file_id", "left_semi"
    )
    book = load_book(valid_files, lines, lookup, as_of, output_dir)
    scores = score_mortgage_book(book, model, output_dir)

    feed_scores = [
        rows.join(scores.dropna(subset=row_id), row_id, "left").select(
            "file_id", F.lit(1).alias("loaded"), *SCORES
        )
        for rows, row_id in (
            (book.campaign, CAMPAIGN.row_id),
            (book.mortgage, MORTGAGE.row_id),
        )
    ]
    non_empty_lines = lines.filter(F.col("raw_line") != "").select("file_id", "line_id")
    by_file = union_all([non_empty_lines, *feed_scores]).groupBy("file_id")
    totals = by_file.agg(
        F.count("line_id").alias("line_count"),
        F.count("loaded").alias("loaded_rows"),
        F.count("probability_response").alias("scored"),
        F.sum("predicted_response").alias("targeted"),
        F.max("probability_response").alias("max_probability"),
    )
    report = schema_checks.join(totals, "file_id", "left").fillna(0, _COUNT_COLUMNS)
    return storage.write_table(report, f"{output_dir}/deliveries")
