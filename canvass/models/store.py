"""Persist encoders and models as plain Parquet, which is portable and executes no code on load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.models.forest import Forest
from canvass.models.model import CleaningParams, ResponseModel
from canvass.operators.sizing import collect_bounded
from canvass.sources import schemas, storage
from canvass.sources.tables import Tables

MAX_NODES = 2_000_000
MAX_MODELS = 1_000


def _load_forest(base_score: float, nodes: DataFrame) -> Forest:
    table = collect_bounded(
        nodes.select(*schemas.NODES_SCHEMA.names), MAX_NODES, "tree nodes"
    )
    return Forest.from_table(base_score, table)


def save_encoder(layout: DataFrame, path: str) -> None:
    """Save a layout from ``encoding.fit_one_hot`` as a standalone table."""
    storage.write_table(layout.select(*schemas.LAYOUT_SCHEMA.names), path)


def load_encoder(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest layout written by ``save_encoder``."""
    return storage.read_table(spark, path)


def save_model(
    spark: SparkSession,
    model: ResponseModel,
    path: str,
    search_results: DataFrame | None = None,
) -> None:
    """Save the encoder, trees, cleaning parameters and search results in one atomic commit."""
    header = spark.range(1).select(
        F.lit(model.forest.base_score).alias("base_score"),
        F.lit(model.cleaning is not None).alias("has_cleaning"),
        F.current_timestamp().alias("saved_at"),
    )
    artifacts = {
        "header": header,
        "encoder": model.layout(spark),
        "trees": model.nodes(spark),
    }
    if model.cleaning:
        artifacts |= model.cleaning._asdict()
    if search_results is not None:
        artifacts["search"] = search_results
    with storage.publishing(spark, path) as model_dir:
        for name, df in artifacts.items():
            df.hint("rebalance").write.parquet(f"{model_dir}/{name}")


def load_model(spark: SparkSession, path: str) -> ResponseModel:
    """Load the latest model written by ``save_model``."""
    model_dir = storage.latest_version_path(spark, path)
    header = spark.read.parquet(f"{model_dir}/header").first()
    layout = spark.read.schema(schemas.LAYOUT_SCHEMA).parquet(f"{model_dir}/encoder")
    nodes = spark.read.schema(schemas.NODES_SCHEMA).parquet(f"{model_dir}/trees")
    cleaning = None
    if header.has_cleaning:
        cleaning = CleaningParams(
            *(
                spark.read.parquet(f"{model_dir}/{name}")
                for name in CleaningParams._fields
            )
        )
    return ResponseModel.of(layout, _load_forest(header.base_score, nodes), cleaning)


def load_search_results(spark: SparkSession, path: str) -> DataFrame:
    """Load the cross-validation results saved with a model."""
    return spark.read.parquet(f"{storage.latest_version_path(spark, path)}/search")


@dataclass(frozen=True)
class ModelCatalog:
    """A catalog of named models stored in three shared tables."""

    models: DataFrame
    columns: DataFrame
    trees: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> ModelCatalog:
        return cls(*map(tables.read, ("saved_models", "saved_columns", "saved_trees")))

    def names(self) -> list[str]:
        names_table = collect_bounded(
            self.models.select("model_name"), MAX_MODELS, "saved models"
        )
        return sorted(names_table["model_name"].to_pylist())

    def layout(self, name: str) -> DataFrame:
        return _filter_by_model_name(self.columns, name)

    def load(self, name: str) -> ResponseModel:
        header = _filter_by_model_name(self.models, name).first()
        if header is None:
            raise KeyError(f"No saved model is named {name!r}")
        forest = _load_forest(
            header.base_score, _filter_by_model_name(self.trees, name)
        )
        return ResponseModel.of(self.layout(name), forest)


def _filter_by_model_name(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("model_name") == name).drop("model_name")
