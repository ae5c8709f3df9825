"""Evaluation of past runs using logged scores and the outcomes observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import calibration, evaluation
from canvass.plans import model_review
from canvass.preset import PROTECTED_COLUMNS
from canvass.queries.inputs import load_table

RUN_KEYS = ("run_name",)
SAMPLE_KEYS = ("run_name", "sample_name")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_review.labelled_scores(load_table(spark, data_dir, "past_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class for each run and sample."""
    return evaluation.confusion_matrix(
        _load_labelled_scores(spark, data_dir), "outcome", "predicted", SAMPLE_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class prior, precision, recall and accuracy for each run and sample."""
    scores = _load_labelled_scores(spark, data_dir)
    metrics = evaluation.classification_metrics(
        scores, "outcome", "predicted", SAMPLE_KEYS
    )
    return metrics.drop("tp", "fp", "fn", "tn")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each run and sample, dropping redundant points."""
    return evaluation.roc_curve(
        _load_labelled_scores(spark, data_dir), "outcome", "score", SAMPLE_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC from both scores and binary predictions."""
    return evaluation.roc_auc(
        _load_labelled_scores(spark, data_dir), "outcome", "score", SAMPLE_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC using sketches, in a single scan with bounded memory."""
    return evaluation.approx_roc_auc(
        _load_labelled_scores(spark, data_dir), "outcome", "score", SAMPLE_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target list size, precision and recall at thresholds from 5% to 95%."""
    return evaluation.threshold_sweep(
        _load_labelled_scores(spark, data_dir), "outcome", "score", SAMPLE_KEYS
    )


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute responders captured and lift over random targeting for each score decile."""
    scores = _load_labelled_scores(spark, data_dir)
    return evaluation.lift_by_decile(
        scores, "outcome", "score", "score_id", SAMPLE_KEYS
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration per run from class-weighted scores to response probabilities."""
    return calibration.isotonic_fit(
        _load_labelled_scores(spark, data_dir), "outcome", "score", RUN_KEYS
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scored, rejected and targeted row counts and the maximum probability per run."""
    return evaluation.score_summary(
        load_table(spark, data_dir, "past_scores"), "score", RUN_KEYS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each run's probabilities with ten equal-width bins."""
    scores = model_review.filter_valid_scores(
        load_table(spark, data_dir, "past_scores")
    )
    return evaluation.score_histogram(scores, "score", "score_id", RUN_KEYS)


def targeting_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's targeting rate by sex, religion, race and country of origin."""
    score_log = load_table(spark, data_dir, "past_scores")
    mortgage = load_table(spark, data_dir, "mortgage")
    return model_review.targeting_by_group(score_log, mortgage, PROTECTED_COLUMNS)
