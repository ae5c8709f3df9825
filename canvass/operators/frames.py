"""DataFrame projections and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.functions.recoding import nan_as_null


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``keep``."""
    return df.toDF(*(name if name in keep else name + suffix for name in df.columns))


def select_features(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep``, then the features in model order, with numeric ones as doubles or null."""
    return df.select(
        *keep, *categorical, *(nan_as_null(F.col(n)).alias(n) for n in numeric)
    )


def replace_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns from old to new names, dropping existing columns that would collide."""
    conflicting_cols = {new for old, new in mapping.items() if old in df.columns} - set(
        mapping
    )
    pruned_df = df.drop(*conflicting_cols)
    return pruned_df.toDF(*(mapping.get(name, name) for name in pruned_df.columns))


def drop_if_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*cols)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``; missing columns and failed casts become null."""
    return df.select(
        *(
            (F.col(f.name) if f.name in df.columns else F.lit(None)).try_cast(
                f.dataType
            )
            for f in schema
        )
    ).toDF(*schema.names)


def filter_labelled(df: DataFrame, response_col: str) -> DataFrame:
    """Return the rows with a non-null response, even if its value is invalid."""
    return df.where(F.col(response_col).isNotNull())


def filter_predicted_positives(scored_df: DataFrame) -> DataFrame:
    """Return the rows with a positive predicted response."""
    return scored_df.where(F.col("predicted_response") == 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown copies an expression into every filter moved below the projection, including
    null checks inferred from joins. Catalyst cannot push those below the generator used here.
    """
    packed = F.struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, packed.alias("_packed")).select(
        *other_cols, F.inline(F.array("_packed"))
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids a job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_feature_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return the names as a ``feature`` column, so reports can include features with no data."""
    return create_literal_df(spark, zip(names), "feature string")


def unpivot_categorical(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` into ``feature`` and string ``level_text``, retaining ``keep``."""
    string_df = df.select(*keep, *(F.col(name).cast("string") for name in cols))
    return string_df.unpivot(list(keep), list(cols), "feature", "level_text")


def unpivot_numeric(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` into ``feature`` and ``value`` (null if missing), retaining ``keep``."""
    return select_features(df, (), cols, keep).unpivot(
        list(keep), list(cols), "feature", "value"
    )
