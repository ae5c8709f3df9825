"""Toxicity scoring using gradient-boosted trees on dense text features, with isotonic calibration.

Features use a lexicon learned from the labels, so any language is supported. Each word or stem is
weighted by a lower confidence bound on the fraction of its mentions that are toxic. Training
features use out-of-fold lexicons to prevent target leakage; otherwise the trees would overfit to
incidental terms that identify individual rows.

Training uses a bounded sample of the labelled documents. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.calibrated_trees import CalibratedTrees
from canvass.llm.texts import (
    map_texts,
    reduce_runs,
    shingle_hashes,
    slice_batches,
    sanitized_text,
)
from canvass.llm.toxicity_features import (
    WEIGHT_TIERS,
    Lexicon,
    Tokens,
    dense_features,
    monotone_constraints,
)
from canvass.models.forest import to_list_array
from canvass.workspace import materialize

THRESHOLD = 0.5
NUM_FOLDS = 5
# Training limits: maximum sampled documents and maximum candidate terms for the lexicon.
TRAINING_ROWS, CANDIDATE_TERMS = 30_000, 300_000

_MIN_TOXIC_DOCUMENTS = 3
# Per-document cap on term frequency. Repeats count because abusive terms tend to recur within a
# document, while incidental ones do not.
_MAX_MENTIONS = 4
# Z-score of the Wilson interval whose lower bound is used as the term weight.
_CONFIDENCE = 2.0
# Odd multipliers, each deriving a different MinHash function from the same shingle hash.
_MINHASH_MULTIPLIERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Scores depend only on the full text, with null treated as empty."""

    lexicon: Lexicon
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
    ) -> ToxicityModel:
        """Train on at most ``training_rows`` documents whose ``toxic`` label is 0 or 1.

        Labels with a null ID or no matching document are ignored, and an ID with conflicting labels
        is treated as toxic. Exact and near duplicates count once. Without toxic examples, every
        score is close to 0.
        """
        sample_df = _deduplicate_sample(
            materialize(_sample_labelled_docs(docs, labels, training_rows))
        )
        terms = _find_candidate_terms(sample_df)
        fold_counts = _count_terms_by_fold(sample_df, terms)
        totals = fold_counts.sum(axis=0)
        train_data = _cross_fit_features(
            sample_df,
            [_build_lexicon(terms, totals - held_out) for held_out in fold_counts],
        )
        trees = CalibratedTrees.fit(
            *train_data, rising=np.flatnonzero(monotone_constraints())
        )
        return cls(_build_lexicon(terms, totals), trees)

    def probability(self) -> Column:
        """Return the calibrated probability that a row's ``text`` is toxic."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.trees.probabilities(dense_features(texts, self.lexicon))
            )

        return map_texts(score_batch, sanitized_text(), "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, preserving all rows including duplicates."""
        return docs.withColumn("score", self.probability())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self.probability() < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` IDs by hash, returning one ``text`` and ``label`` per ID."""
    labels_by_doc = labels.filter(F.col("toxic").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.max("toxic").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    sample_df = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sample_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop rows that share a MinHash and label with a lower-ID row, and assign a ``fold``.

    Otherwise, many variants of a single toxic text would make all its words appear toxic.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        hashes, counts = shingle_hashes(texts, width=5, seed=0)
        minhashes = [
            reduce_runs(np.minimum, hashes * m, counts) for m in _MINHASH_MULTIPLIERS
        ]
        return to_list_array(
            pa.array(np.column_stack(minhashes).view(np.int64).ravel()), len(texts)
        )

    signatures = map_texts(compute_minhashes, F.col("text"), "array<long>")
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "minhash"))
    duplicate_ids = materialize(
        sample_df.select("doc_id", "label", signatures.alias("signature"))
        .select("doc_id", "label", F.explode_outer("signature").alias("minhash"))
        .withColumn("earliest", min_doc_id)
        .filter(F.col("doc_id") != F.col("earliest"))
        .select("doc_id")
    )
    deduplicated_df = sample_df.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")
    return deduplicated_df.withColumn(
        "fold", F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS))
    )


def _count_mentions(
    tokens: Tokens, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term ID and frequency of each distinct (text, term) pair.

    ``term_ids`` maps each distinct spelling to its term ID, or null if it has none.
    """
    word_term_ids = term_ids.fill_null(-1).to_numpy()[tokens.spelling_nos]
    in_vocab = word_term_ids >= 0
    pairs = tokens.text_nos[in_vocab].astype(np.int64) << 32 | word_term_ids[in_vocab]
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    return unique_pairs >> 32, unique_pairs & 0xFFFF_FFFF, counts


def _find_candidate_terms(sample_df: DataFrame) -> pa.Array:
    """Return the most common terms found in at least ``_MIN_TOXIC_DOCUMENTS`` toxic documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"])
            for dict_encoded in map(pc.dictionary_encode, tokens.terms()):
                _, term_ids, _ = _count_mentions(tokens, dict_encoded.indices)
                yield pa.record_batch(
                    {"term": dict_encoded.dictionary, "n": np.bincount(term_ids)}
                )

    partial_counts = sample_df.filter(F.col("label") == 1).mapInArrow(
        count_doc_freqs, "term string, n long"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    candidates = doc_freqs.filter(F.col("n") >= _MIN_TOXIC_DOCUMENTS).orderBy(
        F.desc("n"), "term"
    )
    return candidates.limit(CANDIDATE_TERMS).toArrow()["term"].combine_chunks()


def _count_terms_by_fold(sample_df: DataFrame, terms: pa.Array) -> np.ndarray:
    """Count clean mentions, toxic mentions and toxic documents for each fold and term."""
    shape = (NUM_FOLDS, 3, len(terms))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"])
            folds = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            for batch_terms in tokens.terms():
                rows, term_ids, freqs = _count_mentions(
                    tokens, pc.index_in(batch_terms, terms)
                )
                np.add.at(
                    counts,
                    (folds[rows], labels[rows], term_ids),
                    freqs.clip(0, _MAX_MENTIONS),
                )
                np.add.at(counts, (folds[rows], -1, term_ids), labels[rows])
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    totals = (
        sample_df.mapInArrow(count_terms, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return counts


def _build_lexicon(terms: pa.Array, counts: np.ndarray) -> Lexicon:
    clean_mentions, toxic_mentions, toxic_doc_counts = counts
    mentions = np.maximum(clean_mentions + toxic_mentions, 1)
    z = _CONFIDENCE
    margin = z * np.sqrt(clean_mentions * toxic_mentions / mentions + z**2 / 4)
    weights = (toxic_mentions + z**2 / 2 - margin) / (mentions + z**2)
    is_selected = (weights >= WEIGHT_TIERS[0]) & (
        toxic_doc_counts >= _MIN_TOXIC_DOCUMENTS
    )
    return Lexicon(terms.filter(is_selected), weights[is_selected])


def _cross_fit_features(
    sample_df: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """Return the sample's features, labels and folds, using ``lexicons[i]`` for fold ``i``."""
    featurize = partial(_featurize_batches, lexicons=lexicons)
    schema = "doc_id long, label int, fold int, features array<double>"
    table = sample_df.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    num_features = len(monotone_constraints())
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(len(table), num_features)
    )
    return features, table["label"].to_numpy(), table["fold"].to_numpy()


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], *, lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for fold in pc.unique(batch["fold"]):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            features = dense_features(fold_batch["text"], lexicons[fold.as_py()])
            yield pa.record_batch(
                {
                    "doc_id": fold_batch["doc_id"].cast(pa.int64()),
                    "label": fold_batch["label"],
                    "fold": fold_batch["fold"],
                    "features": to_list_array(
                        pa.array(features.ravel()), len(fold_batch)
                    ),
                }
            )
