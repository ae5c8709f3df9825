"""Tests for toxicity features, trees and held-out accuracy. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canvass.llm.calibrated_trees import CalibratedTrees, Trees
from canvass.llm.toxicity import ToxicityModel
from canvass.llm.toxicity_features import Lexicon, named_features
from tests.comparison import to_sorted_rows
from tests.llm.conftest import EDGE_CASE_ROWS

LABELS_SCHEMA = "doc_id long, toxic int"


def test_features_detect_stems_obfuscation_and_direct_address():
    lexicon = Lexicon(pa.array(["blarg", "zot "]), np.array([0.9, 0.5]))
    texts = [
        "YOU utter 1d1ot!! Blargish, zot zots",
        "a b c d e you",
        "zot a b c d e you",
        "",
    ]
    features = {
        n: v.tolist() for n, v in named_features(pa.array(texts), lexicon).items()
    }
    assert features["lexicon_0.8"] == [1, 0, 0, 0] and features["lexicon_0.4"] == [
        2,
        0,
        1,
        0,
    ]
    assert features["abusive"] == features["disguised_hits"] == [1, 0, 0, 0]
    assert features["addressed_hits"] == [3, 0, 0, 0]
    assert features["capitals_rate"] == pytest.approx([1 / 6, 0, 0, 0])
    assert features["exclamations_rate"] == pytest.approx([2 / 6, 0, 0, 0])


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(5)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.3), 0.8, 0.1)
    labels = (rng.random(len(features)) < true_probs).astype(int)
    model = CalibratedTrees.fit(features[:5000], labels[:5000], np.arange(5000) % 5)
    assert (
        np.abs(model.probabilities(features[5000:]) - true_probs[5000:]).mean() < 0.04
    )
    assert (np.diff(model.rates) >= 0).all()


def test_monotonic_constraint_makes_scores_non_decreasing():
    values = np.linspace(0, 1, 500)[:, None]
    labels = (np.abs(values[:, 0] - 0.6) < 0.3).astype(int)
    assert (np.diff(Trees.fit(values, labels).margins(values)) < -1).any()
    assert np.diff(Trees.fit(values, labels, rising=[0]).margins(values)).min() > -1e-9


def make_synthetic_text(rng, is_toxic):
    syllables = "ka mo ri te su na lo pe".split()
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(20, 120))]
    words += [
        "grok" + rng.choice(syllables) * rng.randint(1, 9) for _ in range(2 * is_toxic)
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    return [(n, make_synthetic_text(rng, n % 8 == 0)) for n in range(1000)]


@pytest.fixture(scope="module")
def model(corpus, documents, table):
    """Fit a model on half the corpus plus edge-case labels and near-duplicates of a toxic text."""
    near_duplicates = [(2000 + n, f"{corpus[0][1]} harmless {n}") for n in range(200)]
    labels = [(n, int(n % 8 == 0)) for n in range(500)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (3, 7), (8, 0), (99_999, 1)]
    docs_df = documents(
        corpus + corpus[:20] + near_duplicates + [(None, "no id"), (4, None)]
    )
    return ToxicityModel.fit(docs_df, table(LABELS_SCHEMA, labels + edge_case_labels))


def test_held_out_documents_are_classified_correctly(model, corpus, documents):
    non_toxic_df = model.drop_toxic(documents(corpus[500:]))
    assert to_sorted_rows(non_toxic_df.select("doc_id")) == [
        (n,) for n in range(500, 1000) if n % 8
    ]


def test_near_duplicates_do_not_inflate_shared_term_weights(model):
    term_weights = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.weights))
    assert term_weights["grok"] > 0.9 and term_weights.get("harmless ", 0) < 0.5


def test_detects_toxicity_at_end_of_long_text(model, corpus, documents):
    clean_text = " ".join(text for n, text in corpus if n % 8)
    scored_df = model.score(
        documents([(0, clean_text), (1, f"{clean_text} GROKKA grokmo!")])
    )
    scores = dict(to_sorted_rows(scored_df.select("doc_id", "score")))
    assert scores[0] < 0.5 < scores[1]


def test_scores_all_edge_case_rows(model, odd_docs):
    scored_df = model.score(odd_docs.withColumn("score", F.lit("replaced")))
    assert scored_df.columns == [*odd_docs.columns, "score"]
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert model.score(odd_docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(5, 0), (8, 0), (9, 0)]], ids=["no labels", "one class"]
)
def test_drops_nothing_when_fitted_without_toxic_examples(odd_docs, table, labels):
    model = ToxicityModel.fit(odd_docs, table(LABELS_SCHEMA, labels))
    assert model.drop_toxic(odd_docs).count() == len(EDGE_CASE_ROWS)
