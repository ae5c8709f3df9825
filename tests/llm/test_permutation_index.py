"""Tests for the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm.permutation_index import IndexSettings, PermutationIndex
from canvass.llm.pivots import Pivots, footrule_distances
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm import naive

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_footrule_distance_sums_prefix_rank_differences():
    pivots = Pivots(np.array([[0.0], [1.0], [2.0], [3.0]]))
    points = np.array([[0.1], [2.9]])
    assert pivots.nearest(points, 3).tolist() == [[0, 1, 2], [3, 2, 1]]
    distances = footrule_distances(pivots.nearest(points, 3), pivots.positions(points))
    assert distances.tolist() == [[0, 3 + 1 + 1], [3 + 1 + 1, 0]]


@pytest.mark.parametrize("cluster_spread", [0, 5], ids=["no structure", "clusters"])
def test_recall_with_heavily_duplicated_vector(table, cluster_spread, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    rng = np.random.default_rng(4)
    centres = 1000 + cluster_spread * rng.normal(size=(40, 16))
    points = (centres[np.arange(3000) % 40] + rng.normal(size=(3000, 16))).astype(
        np.float32
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points))
    vectors_df = table(
        VECTORS_SCHEMA, [(n, point.tolist()) for n, point in vectors.items()]
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")

    index = PermutationIndex.build(
        vectors_df, IndexSettings(sample_rows=1500, shelf_rows=500)
    )
    actual = {
        (q, v): score for q, _, v, score in to_sorted_rows(index.search(queries_df))
    }
    expected = [
        row
        for q in range(0, 3000, 50)
        for row in naive.brute_force_neighbours(vectors, q)
    ]
    recall = np.mean(
        [actual.get((q, v)) == pytest.approx(score) for q, _, v, score in expected]
    )
    assert len(actual) == len(expected) and recall >= 0.95
    assert index.recall(queries_df) == pytest.approx(recall)
    assert index.reach.files < len(index.pivots) / 4


def test_skips_invalid_vectors_and_deduplicates_rows(table):
    valid_vectors = {1: [1, 0], 2: [0, 1], 3: [0, 1], 4: [2.0**100, 0], -5: [1, 1]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = table(
        VECTORS_SCHEMA,
        [
            *valid_vectors.items(),
            (3, [0, 1]),
            (None, [1, 0]),
            *enumerate(invalid_vectors, start=10),
        ],
    ).withColumns(
        {
            name: F.lit("mine")
            for name in ("vector", "prefix", "pivot", "shelf", "score")
        }
    )
    expected = [
        row
        for query_id in valid_vectors
        for row in naive.brute_force_neighbours(valid_vectors, query_id)
    ]
    assert_same_rows(PermutationIndex.build(vectors_df).search(vectors_df), expected)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, None)]], ids=["none", "one", "unusable"]
)
def test_search_without_candidates_returns_no_neighbours(table, rows):
    vectors_df = table(VECTORS_SCHEMA, rows)
    actual_df = PermutationIndex.build(vectors_df).search(vectors_df)
    assert actual_df.isEmpty() and actual_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
