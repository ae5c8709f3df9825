"""Outlier capping and null imputation using precomputed statistics.

Each statistics table has one row per feature, so its values are inlined as literals to avoid a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.recoding import flag


def cap_outliers(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Clamp each feature to its bounds from ``statistics.iqr_bounds``, preserving nulls."""
    feature_bounds = (
        bounds.select("feature", "lower_fence", "upper_fence").dropna().collect()
    )
    capped_cols = {}
    for name, lower, upper in feature_bounds:
        value = F.col(name)
        capped_cols[name] = (
            F.when(value > upper, upper).when(value < lower, lower).otherwise(value)
        )
    return df.withColumns(capped_cols)


def impute_median(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill nulls from ``statistics.medians``; ``filled_count`` counts the values imputed per row."""
    return _fill_nulls(df, dict(medians.select("feature", "median").collect()))


def impute_mode(df: DataFrame, modes: DataFrame) -> DataFrame:
    """Fill nulls from ``statistics.modes``; ``filled_count`` counts the values imputed per row."""
    return _fill_nulls(df, dict(modes.select("feature", "mode").collect()))


def _fill_nulls(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    filled_cols = {
        name: F.coalesce(name, F.lit(value).cast(df.schema[name].dataType))
        for name, value in fill_values.items()
    }
    null_count = sum((flag(F.isnull(name)) for name in fill_values), F.lit(0))
    return df.withColumns({**filled_cols, "filled_count": null_count})
