"""Training pipeline and its variants: split, encode, fit, evaluate, explain and save."""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.models import explain, store
from canvass.models.binning import MAX_BINS
from canvass.models.boosting import fit_booster
from canvass.models.growth import BoostingParams
from canvass.models.model import CleaningParams, ResponseModel, predict
from canvass.models.shapley import expected_log_odds
from canvass.models.tuning import TREE_COUNT_GRID, Grid, Metric, grid_search
from canvass.operators import evaluation, quality
from canvass.operators.encoding import fit_one_hot
from canvass.operators.frames import create_feature_names_df, union_all
from canvass.operators.ranking import top_k_rows
from canvass.operators.sampling import (
    TEST,
    TRAIN,
    sample,
    stratified_folds,
    stratified_split,
)
from canvass.plans.features import build_training_link_features
from canvass.plans.links import labelled_links
from canvass.plans.prepare import CustomerFiles
from canvass.preset import FEATURES, LABEL, SENSITIVE_FEATURES, FeatureSet
from canvass.session import run_concurrently
from canvass.sources import storage
from canvass.workspace import materialize

ROW_ID = "campaign_id"
SCORE = "probability_response"
PREDICTION = "predicted_response"


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with train/test split and cross-validation fold assignments.

    Fitting uses only the train split, with up to about ``max_bins`` bins per numeric feature.
    """

    rows: DataFrame
    features: FeatureSet = FEATURES
    max_bins: int = MAX_BINS

    @classmethod
    def of(
        cls,
        files: CustomerFiles,
        features: FeatureSet = FEATURES,
        max_bins: int = MAX_BINS,
    ) -> TrainingSet:
        """Build a training set from the customer files.

        Splits and folds are assigned on the narrow link table first, so the wide feature table
        is materialized only once.
        """
        links = labelled_links(files).select(ROW_ID, "mortgage_id", "area_c", LABEL)
        split_df = materialize(stratified_split(materialize(links), LABEL, ROW_ID))
        folds_df = stratified_folds(split_df, LABEL, ROW_ID)
        features_df = build_training_link_features(
            folds_df, files, ["sample_name", "fold_no"]
        )
        return cls(materialize(features_df), features, max_bins)

    @property
    def train(self) -> DataFrame:
        return sample(self.rows, TRAIN)

    @property
    def test(self) -> DataFrame:
        return sample(self.rows, TEST)

    def predictions(self, model: ResponseModel) -> DataFrame:
        return predict(model, self.rows).select(
            ROW_ID, LABEL, "sample_name", SCORE, PREDICTION
        )


def _fit_feature_layout(train_df: DataFrame, features: FeatureSet) -> DataFrame:
    return materialize(fit_one_hot(train_df, features.categorical, features.numeric))


def fit_model(
    data: TrainingSet,
    model_path: str,
    params: BoostingParams = BoostingParams(),
    clean: bool = False,
) -> ResponseModel:
    """Fit and save a model, then return the reloaded model.

    If ``clean`` is set, cap outliers and impute missing values before fitting, and store the
    cleaning parameters with the model.
    """
    train_df = data.train
    features = data.features
    cleaning = None
    if clean:
        cleaning = CleaningParams.fit(train_df, features.categorical, features.numeric)
        train_df = cleaning.apply(train_df)
        _warn_on_missing_values(cleaning.apply(data.rows), features)
    layout = _fit_feature_layout(train_df, features)
    forest = fit_booster(train_df, layout, LABEL, ROW_ID, params, data.max_bins)
    store.save_model(
        train_df.sparkSession, ResponseModel.of(layout, forest, cleaning), model_path
    )
    return store.load_model(train_df.sparkSession, model_path)


def _warn_on_missing_values(imputed_df: DataFrame, features: FeatureSet) -> None:
    """Warn about features that still contain nulls after imputation.

    This only happens when a feature is entirely null in the train split. The trees can handle
    these missing values.
    """
    report = quality.check_no_nulls(imputed_df, features.names)
    if null_features := [
        name for name in quality.failed_subjects(report) if name != quality.TOTAL
    ]:
        warnings.warn(
            f"Still missing after filling, for lack of training values: {null_features}"
        )


def run_grid_search(
    data: TrainingSet, grid: Grid, base_params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Cross-validate the grid on the train split, returning one row per parameter set and fold."""
    fit_args = data.train, _fit_feature_layout(data.train, data.features), LABEL, ROW_ID
    return grid_search(
        *fit_args, grid, base_params, refit=False, max_bins=data.max_bins
    ).results


def tune_model(
    data: TrainingSet,
    model_path: str,
    grid: Grid = TREE_COUNT_GRID,
    base_params: BoostingParams = BoostingParams(),
    metric: Metric = "accuracy",
) -> ResponseModel:
    """Run a grid search, save the refitted best model with the results, and return it reloaded."""
    spark = data.rows.sparkSession
    layout = _fit_feature_layout(data.train, data.features)
    fit_args = data.train, layout, LABEL, ROW_ID
    search = grid_search(
        *fit_args, grid, base_params, metric=metric, max_bins=data.max_bins
    )
    store.save_model(
        spark, ResponseModel.of(layout, search.forest), model_path, search.results
    )
    return store.load_model(spark, model_path)


def holdout_metrics(predictions: DataFrame, num_trees: int) -> DataFrame:
    """Return a single row with the train split's size and accuracy, and all test metrics."""
    train_metrics, test_metrics = (
        evaluation.classification_metrics(sample(predictions, split), LABEL, PREDICTION)
        for split in (TRAIN, TEST)
    )
    auc_df = evaluation.roc_auc(sample(predictions, TEST), LABEL, SCORE)
    train_struct, auc_struct = (
        df.select(F.struct("*")).scalar() for df in (train_metrics, auc_df)
    )
    return test_metrics.withColumns(
        {"on_train": train_struct, "area": auc_struct}
    ).select(
        F.col("on_train.row_count").alias("train_rows"),
        F.col("row_count").alias("test_rows"),
        "on_train.class_prior",
        F.lit(num_trees).alias("trees"),
        F.col("on_train.accuracy").alias("train_accuracy"),
        "tp",
        "fp",
        "fn",
        "tn",
        F.col("precision_rate").alias("test_precision"),
        F.col("recall_rate").alias("test_recall"),
        F.col("accuracy").alias("test_accuracy"),
        "area.auc_score",
        "area.auc_label",
    )


def write_model_reports(
    data: TrainingSet, model: ResponseModel, output: str
) -> DataFrame:
    """Write the model's evaluation and explanation tables, and return its summary metrics."""
    spark = data.rows.sparkSession
    row_level_tables = {
        "predictions": data.predictions(model),
        "contributions": explain.shap_values(model, data.test, ROW_ID),
    }
    predictions, contributions = storage.write_tables(row_level_tables, output).values()
    test_predictions = sample(predictions, TEST)
    importances = explain.feature_importance(model.nodes(spark), model.layout(spark))
    report_tables = {
        "roc_curve": evaluation.roc_curve(test_predictions, LABEL, SCORE),
        "confusion_matrix": evaluation.confusion_matrix(
            test_predictions, LABEL, PREDICTION
        ),
        "importances": explain.top_features(importances, k=None),
        "top_features": explain.top_features(importances),
        "contribution_summary": explain.shap_summary(model, data.test, contributions),
    }
    storage.write_tables(report_tables, output)
    # Write the metrics table last so it acts as a completion marker for the report.
    metrics = holdout_metrics(predictions, len(model.forest.trees))
    return storage.write_table(metrics, f"{output}/metrics")


def train_response_model(
    files: CustomerFiles,
    output: str,
    features: FeatureSet = FEATURES,
    grid: Grid = TREE_COUNT_GRID,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Tune a model on the customer files, save it to ``<output>/model``, and write its reports."""
    data = TrainingSet.of(files, features, max_bins)
    return write_model_reports(data, tune_model(data, f"{output}/model", grid), output)


def rank_features(
    data: TrainingSet, model: ResponseModel, contributions_path: str
) -> DataFrame:
    """Rank features by mean absolute SHAP value on the test split, and report their importance.

    Also write each test row's contributions and the base value to ``contributions_path``.
    """
    spark = data.rows.sparkSession
    shap_df = model.clean(data.test).select(
        ROW_ID,
        explain.feature_contributions(model).alias("contributions"),
        F.lit(expected_log_odds(model.forest)).alias("base_value"),
    )
    contributions = storage.write_table(shap_df, contributions_path).select(
        F.explode("contributions").alias("feature", "contribution")
    )
    importances = explain.feature_importance(model.nodes(spark), model.layout(spark))
    names = data.features.names
    feature_stats = (
        union_all([create_feature_names_df(spark, names), contributions, importances])
        .groupBy("feature")
        .agg(
            F.zeroifnull(F.sum("importance_pct")).alias("importance_pct"),
            F.zeroifnull(F.avg(F.abs("contribution"))).alias("mean_abs_contribution"),
        )
    )
    ranked_df = top_k_rows(
        feature_stats, [F.desc("mean_abs_contribution"), "feature"], len(names)
    )
    return ranked_df.select(*feature_stats.columns, "place")


def compare_without_features(
    data: TrainingSet,
    output: str,
    excluded: tuple[str, ...] = SENSITIVE_FEATURES,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Compare test metrics for models trained with and without the ``excluded`` features.

    The models are saved to ``<output>/all`` and ``<output>/restricted`` respectively.
    """
    variants = {
        "all": data,
        "restricted": replace(data, features=data.features.without(excluded)),
    }

    def fit_and_evaluate(name: str, variant: TrainingSet) -> DataFrame:
        model = fit_model(variant, f"{output}/{name}", params)
        test_predictions = replace(variant, rows=variant.test).predictions(model)
        return holdout_metrics(materialize(test_predictions), params.trees).select(
            F.lit(name).alias("variant"),
            F.lit(len(variant.features.names)).alias("feature_count"),
            "trees",
            "test_rows",
            (F.col("tp") + F.col("fn")).alias("test_positives"),
            (F.col("tp") + F.col("fp")).alias("targeted"),
            "test_precision",
            "test_recall",
            "auc_score",
        )

    jobs = [
        partial(fit_and_evaluate, name, variant) for name, variant in variants.items()
    ]
    return union_all(run_concurrently(data.rows.sparkSession, jobs))
