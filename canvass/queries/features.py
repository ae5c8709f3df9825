"""Feature tables, with the profiling and preprocessing steps that precede model fitting."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from canvass.models import store
from canvass.operators import cleaning, encoding, sampling, statistics
from canvass.plans import features, links, profiles
from canvass.preset import CURRENT_MODEL, FEATURES, LABEL
from canvass.queries.inputs import (
    load_model_catalog,
    load_customer_files,
    resolve_output_path,
    build_feature_tables,
    load_table,
    load_table_for_parsing,
)
from canvass.sources import storage


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table: 35 features for each contact who answered yes or no."""
    return features.training_features(load_customer_files(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unlabelled table of customers to score, with the same features as training."""
    return features.scoring_features(load_customer_files(spark, data_dir))


def response_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rate and lift for each level of every categorical feature."""
    return profiles.response_rate_by_level(
        training_features(spark, data_dir), FEATURES.categorical
    )


def high_response_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 job titles by response rate in the current campaign data."""
    return profiles.high_response_job_titles(load_table(spark, data_dir, "campaign"))


def high_frequency_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top 10 postcode areas by frequency, with the rest grouped together."""
    return profiles.high_frequency_areas(load_table(spark, data_dir, "campaign"))


def salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile salaries by currency and pay period to expose amounts that failed to parse."""
    return profiles.salary_profile(load_table_for_parsing(spark, data_dir, "mortgage"))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier bounds for each numeric training feature."""
    return statistics.iqr_bounds(training_features(spark, data_dir), FEATURES.numeric)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles, medians and IQR bounds using sketches, at lower cost than exact ones."""
    return statistics.approx_iqr_bounds(
        training_features(spark, data_dir), FEATURES.numeric
    )


def cap_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training IQR bounds and clip the numeric scoring features to them."""
    train_df, scoring_df = build_feature_tables(spark, data_dir)
    bounds = statistics.iqr_bounds(train_df, FEATURES.numeric)
    saved_df = storage.write_table(bounds, resolve_output_path(spark, output))
    return cleaning.cap_outliers(
        scoring_df.select("mortgage_id", *FEATURES.numeric), saved_df
    )


def impute_median(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training medians and use them to impute numeric scoring features."""
    train_df, scoring_df = build_feature_tables(spark, data_dir)
    medians = statistics.medians(train_df, FEATURES.numeric)
    saved_df = storage.write_table(medians, resolve_output_path(spark, output))
    return cleaning.impute_median(
        scoring_df.select("mortgage_id", *FEATURES.numeric), saved_df
    )


def impute_mode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training modes and use them to impute categorical scoring features."""
    train_df, scoring_df = build_feature_tables(spark, data_dir)
    modes = statistics.modes(train_df, FEATURES.categorical)
    saved_df = storage.write_table(modes, resolve_output_path(spark, output))
    return cleaning.impute_mode(
        scoring_df.select("mortgage_id", *FEATURES.categorical), saved_df
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled contacts into train and test, holding out exactly 25% of each class."""
    labelled = links.labelled_links(load_customer_files(spark, data_dir)).select(
        "campaign_id", LABEL
    )
    return sampling.stratified_split(labelled, LABEL, "campaign_id")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with the training rows assigned to five stratified folds."""
    return sampling.stratified_folds(
        stratified_split(spark, data_dir), LABEL, "campaign_id"
    )


def fit_encoder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the one-hot encoder, then return the reloaded feature matrix layout."""
    path = resolve_output_path(spark, output)
    train_df = training_features(spark, data_dir)
    store.save_encoder(
        encoding.fit_one_hot(train_df, FEATURES.categorical, FEATURES.numeric), path
    )
    return encoding.with_column_names(store.load_encoder(spark, path))


def encode_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring rows as a sparse matrix using the current model's saved encoder."""
    layout = load_model_catalog(spark, data_dir).layout(CURRENT_MODEL)
    return encoding.sparse_matrix(
        scoring_features(spark, data_dir), layout, "mortgage_id"
    )


def dense_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring rows with a named column per matrix slot, for tools that need a wide table."""
    encoder = encoding.Encoder.of(
        load_model_catalog(spark, data_dir).layout(CURRENT_MODEL)
    )
    return encoding.apply_one_hot(
        scoring_features(spark, data_dir), encoder, ["mortgage_id"]
    )


def training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled contact as a feature array using the current model's encoder.

    Missing values are represented as NaN.
    """
    encoder = encoding.Encoder.of(
        load_model_catalog(spark, data_dir).layout(CURRENT_MODEL)
    )
    train_df = training_features(spark, data_dir)
    vectors = encoding.assemble_features(train_df, encoder, ["campaign_id", LABEL])
    return vectors.withColumn("features", vector_to_array("features"))
