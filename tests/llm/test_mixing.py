"""Tests for cube sampling invariants and for source mixing against reference targets."""

from collections import Counter

import numpy as np
import pytest

from canvass.llm.cube_sampling import LANDING_UNITS, run_flight_phase, run_landing_phase
from canvass.llm.mixing import apply_mix, cycling_weights, named_weights, plan_mix
from canvass.workspace import materialize
from tests.comparison import to_sorted_rows
from tests.llm import naive
from tests.llm.conftest import EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "sizes", [np.full(300, 7), np.arange(300), np.r_[np.arange(299), 20_000]]
)
def test_flight_phase_preserves_totals_and_landing_error_is_bounded(sizes):
    probs = np.random.default_rng(0).random(len(sizes))
    flight_probs = run_flight_phase(probs, sizes, np.random.default_rng(1))
    assert np.count_nonzero(flight_probs % 1) <= LANDING_UNITS
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )
    selected = run_landing_phase(flight_probs, sizes)
    assert set(selected) == {0, 1} and abs(selected.sum() - probs.sum()) <= 1
    assert abs((selected - probs) @ sizes) <= sizes.max()


def test_flight_phase_preserves_inclusion_probabilities():
    sizes = np.r_[np.arange(39), 900]
    probs = np.linspace(0.05, 0.95, 40)
    trials = [
        run_flight_phase(probs, sizes, np.random.default_rng(seed))
        for seed in range(1500)
    ]
    np.testing.assert_allclose(np.mean(trials, axis=0), probs, atol=0.05)


def assert_plan_meets_targets(plan, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(naive.words(text))
    targets = naive.mix_targets(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source] and 0 <= row.copies <= 3
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert len(plan) == len(rows)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_skewed_source_meets_target_regardless_of_order_and_partitioning(
    documents, many_ranges
):
    sources = ["hot"] * 12 + ["Z", "Z", "Z", "a", "é", "é", "\U0001f600", None, None]
    rows = [(n, "word " * (n * n % 41), sources[n % len(sources)]) for n in range(1200)]
    plans = [
        plan_mix(docs_df, cycling_weights([1, 2, 3]), block_rows=64)
        .drop("row_key")
        .collect()
        for docs_df in (documents(rows), documents(rows[::-1]).repartition(3))
    ]
    assert to_sorted_rows(plans[0]) == to_sorted_rows(plans[1])
    assert_plan_meets_targets(plans[0], rows)
    assert {row.copies for row in plans[0] if row.source == "a"} == {3}
    hot_rows = [row for row in plans[0] if row.source == "hot"]
    expected_doc_count = len(hot_rows) * hot_rows[0].target / hot_rows[0].source_size
    assert sum(row.copies for row in hot_rows) == pytest.approx(
        expected_doc_count, abs=1
    )


def test_mix_follows_plan_for_edge_case_rows(odd_docs, nothing_broadcast):
    plan_df = materialize(plan_mix(odd_docs, cycling_weights([1, 2, 3])))
    assert_plan_meets_targets(plan_df.collect(), EDGE_CASE_ROWS)
    mixed_df = apply_mix(odd_docs, plan_df)
    assert mixed_df.columns == odd_docs.columns
    expected = [
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert to_sorted_rows(mixed_df.select("doc_id", "source")) == to_sorted_rows(
        expected
    )


def test_named_weights_upsample_duplicate_rows_and_exclude_unlisted_sources(documents):
    docs_df = documents([(1, "same", "wanted")] * 10 + [(2, "other", "unlisted")] * 5)
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, named_weights({"wanted": 1})))
    assert to_sorted_rows(mixed_df.select("source")) == [("wanted",)] * 15


def test_empty_input_returns_empty_plan(documents):
    assert plan_mix(documents([]), cycling_weights([1])).isEmpty()
