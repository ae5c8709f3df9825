"""Feature drift between training and scoring data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.frames import (
    create_feature_names_df,
    unpivot_categorical,
    unpivot_numeric,
)
from canvass.operators.ranking import running_totals
from canvass.workspace import materialize

DECIMALS = 6


def _sum_where(condition: Column, count_col: str) -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def feature_drift(
    train_df: DataFrame,
    score_df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> DataFrame:
    """Compute both datasets' null rates, a ``distance`` in [0, 1] and ``unseen_rows`` per feature.

    Uses total variation distance for categorical features and the Kolmogorov-Smirnov statistic
    for numeric ones. A scoring row is unseen if its level is absent from the training data or its
    numeric value is outside the training range.
    """
    features = [*categorical, *numeric]
    combined = materialize(
        train_df.select(
            *features, F.lit(1).alias("train"), F.lit(0).alias("score")
        ).union(score_df.select(*features, F.lit(0), F.lit(1)))
    )
    datasets = ["train", "score"]
    totals = [F.sum(dataset).alias(dataset) for dataset in datasets]
    train_count, score_count = (F.lit(n or 0) for n in combined.agg(*totals).first())

    def compute_null_rates(value_col: str) -> list[Column]:
        return [
            F.try_divide(_sum_where(F.isnull(value_col), dataset), row_count).alias(
                f"{dataset}_null_share"
            )
            for dataset, row_count in zip(datasets, (train_count, score_count))
        ]

    level_counts = (
        unpivot_categorical(combined, categorical, datasets)
        .groupBy("feature", "level_text")
        .agg(*totals)
    )
    frequency_diff = F.try_divide("train", train_count) - F.try_divide(
        "score", score_count
    )
    categorical_drift = level_counts.groupBy("feature").agg(
        *compute_null_rates("level_text"),
        (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
        _sum_where(F.col("train") == 0, "score").alias("unseen_rows"),
    )

    # Rounding is slow, so it is applied to distinct values rather than to rows.
    distinct_values = (
        unpivot_numeric(combined, numeric, datasets)
        .groupBy("feature", "value")
        .agg(*totals)
    )
    rounded = F.round("value", DECIMALS).alias("value")
    value_counts = distinct_values.groupBy("feature", rounded).agg(*totals)
    is_not_null = F.col("value").isNotNull()
    non_null_counts = value_counts.withColumns(
        {
            f"{dataset}_n": F.col(dataset) * is_not_null.cast("int")
            for dataset in datasets
        }
    )
    cumulative = running_totals(
        non_null_counts, ["feature"], ["value"], ["train_n", "score_n"]
    )
    train_cdf, score_cdf = (
        F.try_divide(f"{dataset}_n_so_far", f"{dataset}_n_total")
        for dataset in datasets
    )
    below_train_min = F.col("train_n_so_far") == 0
    above_train_max = F.col("train_n_so_far") - F.col("train_n") == F.col(
        "train_n_total"
    )
    numeric_drift = cumulative.groupBy("feature").agg(
        *compute_null_rates("value"),
        F.max(F.abs(train_cdf - score_cdf)).alias("distance"),
        _sum_where(below_train_min | above_train_max, "score_n").alias("unseen_rows"),
    )

    drift = categorical_drift.unionByName(numeric_drift)
    all_features = create_feature_names_df(train_df.sparkSession, features)
    return all_features.join(drift, "feature", "left").fillna({"unseen_rows": 0})
