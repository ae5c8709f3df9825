"""Tests for SimHash fingerprints, Golay keys and connected components against brute force."""

from itertools import combinations

import numpy as np
import pytest

from canvass.llm.golay import GolayHasher
from canvass.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from canvass.operators.clustering import connected_components
from tests.comparison import to_sorted_rows
from tests.llm import naive
from tests.llm.conftest import EDGE_CASE_ROWS


def signed(bits):
    return bits - (bits >> 63 << 64)


def make_near_duplicates():
    """Build a chain of synthetic documents, each differing from the previous one by two words."""
    words = [f"w{n}" for n in range(400)]
    return [(100 + n, " ".join(["x"] * n + words[n:]), "web") for n in range(0, 40, 2)]


@pytest.mark.parametrize(
    "origin", [0, 2**64 - 1, 0x0123_4567_89AB_CDEF, 0xDEAD_BEEF_0BAD_F00D]
)
def test_fingerprints_within_hamming_distance_four_share_a_key(origin):
    bits = [1 << bit for bit in range(64)]
    masks = [
        sum(flipped_bits)
        for count in range(5)
        for flipped_bits in combinations(bits, count)
    ]
    keys, positions = GolayHasher().keys(
        (np.array(masks, np.uint64) ^ origin).view(np.int64)
    )
    assert np.bincount(positions).max() <= 33
    assert np.bincount(
        positions[np.isin(keys, keys[positions == 0])], minlength=len(masks)
    ).all()


def test_random_fingerprints_have_low_key_collision_rate():
    count = 50_000
    keys, _ = GolayHasher().keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, count)
    )
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / count**2 < 1e-4


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(4, 1024), (4, 60), (4, 4), (1, 4)]
)
def test_spanning_edges_match_all_pairs_components(
    table, max_distance, bucket_rows, setting, many_ranges
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = np.random.default_rng(2)
    centres = rng.integers(2**64, size=12, dtype=np.uint64).tolist()
    noisy_fingerprints = {
        centres[min(n % 18, 11)]
        ^ sum(1 << int(bit) for bit in set(rng.integers(0, 21, 4) * 3))
        for n in range(500)
    }
    fingerprints = sorted(noisy_fingerprints, key=signed)
    fingerprints_df = table(
        "fingerprint long", [(signed(value),) for value in fingerprints]
    )
    components_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance, bucket_rows)
    )
    node_roots = enumerate(naive.components(fingerprints, max_distance))
    assert to_sorted_rows(components_df) == [
        (signed(fingerprints[n]), signed(fingerprints[root]))
        for n, root in node_roots
        if n != root
    ]


def test_handles_edge_case_rows_and_transitive_near_duplicates(
    documents, nothing_broadcast
):
    rows = sorted(
        EDGE_CASE_ROWS + make_near_duplicates(),
        key=lambda row: (row[0] is None, row[0]),
    )
    fingerprints = [naive.fingerprint(text) for _, text, _ in rows]
    expected = [
        (row[0], signed(fingerprint), rows[root][0])
        for row, fingerprint, root in zip(
            rows, fingerprints, naive.components(fingerprints)
        )
    ]
    assert sum(component == 100 for *_, component in expected) > 3
    assert to_sorted_rows(find_near_duplicates(documents(rows))) == to_sorted_rows(
        expected
    )


def test_keeps_one_row_per_component(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert to_sorted_rows(deduped_df.select("doc_id")) == [
        (None,),
        (-3,),
        (5,),
        (5,),
        (8,),
        (11,),
        (2**62,),
    ]


def test_handles_empty_input_and_rejects_unsupported_distance(documents):
    assert find_near_duplicates(documents([])).isEmpty()
    with pytest.raises(ValueError, match="0 to 4"):
        find_near_duplicates(documents([]), max_distance=5)
