"""Tests for evaluation metrics against worked examples and brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from canvass.operators import evaluation
from canvass.operators.calibration import isotonic_fit
from canvass.operators.drift import feature_drift
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.fixture
def scored(table):
    pairs = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.6),
        (1, 0.4),
        (0, 0.4),
        (0, 0.3),
        (0, 0.2),
        (0, 0.1),
    ]
    return table("y int, p double", pairs).withColumn(
        "guess", evaluation.predicted(F.col("p"))
    )


def test_metrics_match_worked_example(scored):
    assert_same_rows(
        evaluation.confusion_matrix(scored, "y", "guess"),
        [(1, 1, 2), (0, 1, 1), (1, 0, 1), (0, 0, 4)],
    )
    assert_same_rows(
        evaluation.precision_recall(scored, "y", "guess"), [(2 / 3, 2 / 3)]
    )
    assert_same_rows(evaluation.accuracy(scored, "y", "guess"), [(3 / 4,)])
    assert_same_rows(evaluation.class_prior(scored, "y"), [(8, 3, 3 / 8)])
    assert_same_rows(evaluation.roc_auc(scored, "y", "p"), [(3, 5, 5 / 6, 11 / 15)])
    assert_same_rows(
        evaluation.score_summary(scored, "p"), [(8, 0, 3, 0.9, "0.900000")]
    )


def test_roc_curve_drops_only_points_between_equal_steps(scored):
    curve_df = evaluation.roc_curve(scored, "y", "p").drop("fpr", "tpr")
    points = [
        (None, 0, 0),
        (0.9, 0, 1),
        (0.8, 1, 1),
        (0.6, 1, 2),
        (0.4, 2, 3),
        (0.1, 5, 3),
    ]
    assert to_sorted_rows(curve_df) == [(i, *point) for i, point in enumerate(points)]
    assert evaluation.roc_curve(scored, "y", "p", drop_intermediate=False).count() == 8


def test_metrics_without_positives(scored):
    negatives_df = scored.filter("y = 0 AND guess = 0")
    assert_same_rows(
        evaluation.precision_recall(negatives_df, "y", "guess"), [(0.0, 0.0)]
    )
    assert_same_rows(evaluation.roc_auc(negatives_df, "y", "p"), [(0, 4, None, None)])
    assert_same_rows(evaluation.approx_roc_auc(negatives_df, "y", "p"), [(0, 4, None)])


def test_histogram_widens_range_for_constant_scores(table):
    constant_df = table("id int, p double", [(1, 0.25), (2, 0.25)])
    histogram_df = evaluation.score_histogram(constant_df, "p", "id", bins=2)
    assert to_sorted_rows(histogram_df) == [(1, -0.25, 0.25, 0), (2, 0.25, 0.75, 2)]


def test_approx_auc_is_close_to_exact_across_score_distributions(spark):
    df = spark.range(30_000).selectExpr(
        "id", "int(rand(1) < 0.1) AS y", "rand(2) AS noise"
    )
    scores_df = df.selectExpr(
        "y",
        """stack(5,
            'smooth', (noise + y / 3) / 2,
            'tight', 0.5 + (noise + y / 3) * 1e-12,
            'coarse', floor(noise * 3 + y) / 4D,
            'constant', 0.3D,
            'few', if(id < 40, noise, NULL)) AS (shape, p)""",
    ).dropna()
    exact = to_sorted_rows(evaluation.roc_auc(scores_df, "y", "p", ["shape"]))
    estimates = to_sorted_rows(
        evaluation.approx_roc_auc(scores_df, "y", "p", ["shape"])
    )
    assert estimates == [(*row[:3], pytest.approx(row[3], abs=0.002)) for row in exact]


def test_isotonic_fit_matches_max_min_formula(table, many_ranges, monkeypatch):
    monkeypatch.setattr("canvass.operators.calibration.FAN_IN", 3)
    rng = random.Random(3)
    probability_fns = {
        "rising": lambda s: s,
        "falling": lambda s: 1 - s,
        "never": lambda s: 0,
    }
    rows = [
        (run, score, int(rng.random() < probability_fn(score)))
        for run, probability_fn in probability_fns.items()
        for score in (rng.randrange(30) / 30 for _ in range(90))
    ]
    expected = []
    for run in probability_fns:
        scores = sorted({score for name, score, _ in rows if name == run})
        groups = [
            [y for name, s, y in rows if (name, s) == (run, score)] for score in scores
        ]
        for i, (score, group) in enumerate(zip(scores, groups)):
            fitted = max(
                min(
                    pooled_mean(groups[start : stop + 1])
                    for stop in range(i, len(groups))
                )
                for start in range(i + 1)
            )
            expected.append((run, score, len(group), sum(group), fitted))
    assert_same_rows(
        isotonic_fit(table("run string, s double, y int", rows), "y", "s", ["run"]),
        expected,
    )


def pooled_mean(groups):
    return sum(map(sum, groups)) / sum(map(len, groups))


def test_feature_drift_with_empty_training_set(table):
    scoring_df = table("s string, x double", [("a", 1.0), (None, None)])
    drift_df = feature_drift(scoring_df.limit(0), scoring_df, ["s"], ["x"])
    assert to_sorted_rows(drift_df) == [
        ("s", None, 0.5, None, 2),
        ("x", None, 0.5, None, 1),
    ]
