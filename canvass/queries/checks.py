"""Data quality checks and training/scoring consistency checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import drift, quality
from canvass.plans import validation
from canvass.plans.prepare import CustomerFiles
from canvass.preset import AS_OF, CURRENT_MODEL, FEATURES
from canvass.queries.features import scoring_features
from canvass.queries.inputs import (
    load_model_catalog,
    load_customer_files,
    resolve_output_path,
    build_feature_tables,
    load_table,
    load_table_for_parsing,
)
from canvass.sources import deliveries
from canvass.sources.schemas import CAMPAIGN, MORTGAGE
from canvass.sources.tables import Tables


def validate_scoring_run(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run seven validation checks covering columns, keys, matrix layout and completeness."""
    return validation.validate_scoring_run(
        load_customer_files(spark, data_dir, as_of),
        load_table(spark, data_dir, "csv_files"),
        load_model_catalog(spark, data_dir).layout(CURRENT_MODEL),
        resolve_output_path(spark, output),
    )


def check_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored files' schemas, keys, label leakage, nulls and encoder compatibility."""
    tables = Tables(spark, data_dir)
    campaign, mortgage = map(tables.as_stored, (CAMPAIGN, MORTGAGE))
    files = CustomerFiles(campaign, mortgage, tables.read("post_towns"), AS_OF)
    return validation.check_model_inputs(
        files, load_model_catalog(spark, data_dir).layout(CURRENT_MODEL)
    )


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each CSV file has its feed's columns and scoring files have no response column."""
    files = load_table(spark, data_dir, "csv_files")
    return deliveries.check_file_columns(files, validation.RESPONSE_COLUMNS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys, distinguishing exact duplicates from conflicting records."""
    campaign = load_table_for_parsing(spark, data_dir, "campaign")
    mortgage = load_table_for_parsing(spark, data_dir, "mortgage")
    return validation.duplicate_keys(campaign, mortgage)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contact and customer counts per month and overall."""
    campaign = load_table(spark, data_dir, "campaign")
    mortgage = load_table(spark, data_dir, "mortgage")
    return validation.distinct_keys_by_month(campaign, mortgage)


def check_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per scoring feature and in total.

    Also report how many come from customers with no linked contact.
    """
    scoring_df = scoring_features(spark, data_dir)
    is_unlinked = F.col("campaign_id").isNull()
    missing_counts = quality.missing_cells(
        scoring_df, FEATURES.names, missing_unlinked=is_unlinked
    )
    return missing_counts.withColumn("passed", F.col("missing") == 0)


def check_matrix_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a rebuilt training matrix has the columns and order the current model expects."""
    saved_layout = load_model_catalog(spark, data_dir).layout(CURRENT_MODEL)
    return validation.matrix_parity(load_customer_files(spark, data_dir), saved_layout)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring data."""
    train_df, scoring_df = build_feature_tables(spark, data_dir)
    return drift.feature_drift(
        train_df, scoring_df, FEATURES.categorical, FEATURES.numeric
    )
