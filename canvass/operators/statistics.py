"""Quantiles, outlier fences, medians and modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from canvass.operators.frames import (
    create_feature_names_df,
    unpivot_categorical,
    unpivot_numeric,
    union_all,
)
from canvass.operators.linkage import deduplicate_by_key
from canvass.operators.ranking import running_totals

IQR_MULTIPLIER = 1.5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Compute the interpolated ``quantile`` of ``value`` per group and ``probability``.

    Ignores nulls and also returns ``value_count``. ``weight`` names a frequency weight column.
    Spark's ``percentile`` collects all distinct values of a group in one task; this ranks them
    across tasks and keeps only those adjacent to a target position.
    """
    value_counts = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.sum(weight or F.lit(1)).alias("n"))
    )

    def position(probability: Column) -> Column:
        return probability * (F.col("n_total") - 1)

    def is_adjacent(probability: Column) -> Column:
        first = F.col("n_so_far") - F.col("n")
        last = F.col("n_so_far") - 1
        return (position(probability) > first - 1) & (position(probability) < last + 1)

    matching_probabilities = F.filter(
        F.lit([float(p) for p in probabilities]), is_adjacent
    )
    adjacent = running_totals(value_counts, keys, ["value"], ["n"]).withColumn(
        "probability", F.explode(matching_probabilities)
    )
    low = F.min("value")
    high = F.max("value")
    fraction = position(F.col("probability")) % 1
    quantile = F.when(low == high, low).otherwise(low + fraction * (high - low))
    return (
        adjacent.groupBy(*keys, "probability", "n_total")
        .agg(quantile.alias("quantile"))
        .withColumnRenamed("n_total", "value_count")
    )


def _with_fences(quartiles: DataFrame, k: float) -> DataFrame:
    margin = k * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )


def iqr_bounds(
    df: DataFrame, cols: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each column's exact quartiles and the outlier fences ``k`` IQRs beyond them."""
    quantiles = exact_quantiles(unpivot_numeric(df, cols), ["feature"], [0.25, 0.75])
    by_feature = union_all(
        [create_feature_names_df(df.sparkSession, cols), quantiles]
    ).groupBy("feature")
    quartiles = by_feature.agg(
        F.zeroifnull(F.max("value_count")).alias("value_count"),
        F.min_by("quantile", "probability").alias("q1"),
        F.max_by("quantile", "probability").alias("q3"),
    )
    return _with_fences(quartiles, k)


def approx_iqr_bounds(
    df: DataFrame,
    cols: Sequence[str],
    k: float = IQR_MULTIPLIER,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Approximate ``iqr_bounds`` and the median ``q2`` in one scan, using mergeable sketches."""
    values = union_all(
        [create_feature_names_df(df.sparkSession, cols), unpivot_numeric(df, cols)]
    )
    percentiles = F.percentile_approx(
        "value", [0.25, 0.5, 0.75], round(1 / relative_error)
    )
    quartiles = values.groupBy("feature").agg(
        F.count("value").alias("value_count"),
        *(percentiles[i].alias(f"q{i + 1}") for i in range(3)),
    )
    return _with_fences(quartiles, k)


def medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the exact ``median`` per ``feature``, omitting all-null columns."""
    quantiles = exact_quantiles(unpivot_numeric(df, cols), ["feature"], [0.5])
    return quantiles.select("feature", F.col("quantile").alias("median"))


def level_order(df: DataFrame) -> list[Column]:
    """Return sort expressions for the ``unpivot_categorical`` output of ``df``.

    Numeric columns sort by value and strings by code point.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_value = F.when(
        F.col("feature").isin(numeric_cols), F.col("level_text").try_cast("double")
    )
    return [numeric_value, F.col("level_text")]


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the ``mode`` per ``feature`` as a string, omitting all-null columns.

    Ties resolve to the smallest value.
    """
    counts = (
        unpivot_categorical(df, cols).dropna().groupBy("feature", "level_text").count()
    )
    most_frequent = deduplicate_by_key(
        counts, ["feature"], [-F.col("count"), *level_order(df)]
    )
    return most_frequent.select("feature", F.col("level_text").alias("mode"))
