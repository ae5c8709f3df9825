"""Helpers for loading query inputs and resolving output paths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from canvass import preset
from canvass.models.model import ResponseModel
from canvass.models.store import ModelCatalog
from canvass.operators.sizing import repartition_if_small
from canvass.plans.features import scoring_features, training_features
from canvass.plans.prepare import CustomerFiles
from canvass.sources.tables import Tables
from canvass.workspace import scratch_folder


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir).read(name)


def load_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table, repartitioning it if small to parallelize expensive per-row work.

    The first column must be the row ID, which is used as the partition key.
    """
    df = load_table(spark, data_dir, name)
    return repartition_if_small(df, df.columns[0])


def load_customer_files(
    spark: SparkSession, data_dir: str, as_of: date = preset.AS_OF
) -> CustomerFiles:
    tables = Tables(spark, data_dir)
    return CustomerFiles(
        *map(tables.read, ("campaign", "mortgage", "post_towns")), as_of
    )


def build_feature_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build the training and scoring feature tables, parsing the customer files only once."""
    files = load_customer_files(spark, data_dir)
    return training_features(files), scoring_features(files)


def load_model_catalog(spark: SparkSession, data_dir: str) -> ModelCatalog:
    return ModelCatalog.of(Tables(spark, data_dir))


def load_current_model(spark: SparkSession, data_dir: str) -> ResponseModel:
    return load_model_catalog(spark, data_dir).load(preset.CURRENT_MODEL)


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or scratch_folder(spark, "output")
