"""Tests for cuckoo filters and line deduplication.

Deduplication is checked against the reference SQL, including after index inserts and deletes.
"""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import line_dedup
from canvass.llm.cuckoo import CuckooFilter
from canvass.llm.line_dedup import LineIndex, deduplicate_lines
from canvass.llm.sql import SHARED_LINE_REMOVAL
from tests.comparison import assert_same_rows, to_sorted_rows


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def test_filter_tracks_membership_across_adds_and_removals():
    initial_keys, added_keys, absent_keys = (
        random_hashes(seed, 14_000) for seed in range(3)
    )
    cuckoo = CuckooFilter.holding(initial_keys)
    assert cuckoo.add(added_keys)
    cuckoo.remove(initial_keys)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(added_keys).all()
    assert (
        cuckoo.contains(initial_keys).mean() < 1e-3
        and cuckoo.contains(absent_keys).mean() < 1e-3
    )
    cuckoo.remove(added_keys)
    assert not any(cuckoo.to_bytes())


def test_filter_reports_overflow_and_removal_of_missing_keys():
    with pytest.raises(KeyError):
        CuckooFilter.holding(random_hashes(0, 5)).remove(random_hashes(1, 1))
    assert not CuckooFilter.holding(random_hashes(0, 5)).add(random_hashes(1, 500))


def assert_deduplicated(actual_df, docs_df):
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.select("doc_id", "text").toArrow())
        expected = conn.sql(SHARED_LINE_REMOVAL).to_arrow_table()
    digest = F.sha2("text", 256).alias("kept_sha256")
    assert_same_rows(
        actual_df.select("doc_id", "n_lines", "n_dropped", digest), expected
    )


def test_keeps_repeats_in_first_document_and_never_drops_short_lines(documents):
    docs_df = documents(
        [
            (1, "ten chars!\nnine char\nten chars!\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé"),
            (2, " TEN Chars!\r\nnine char\n\nten chars!\néééééééééé\nééééééééé"),
            (3, "ten chars!"),
        ]
    )
    assert to_sorted_rows(
        deduplicate_lines(docs_df).select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (1, "ten chars!\nnine char\nten chars!\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé", 5, 0),
        (2, "nine char\n\néééééééééé\nééééééééé", 6, 2),
        (3, "", 1, 1),
    ]


def test_handles_edge_case_rows(odd_docs):
    deduped_df = deduplicate_lines(odd_docs.withColumn("n_lines", F.lit("replaced")))
    assert deduped_df.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    assert_deduplicated(deduped_df, odd_docs)


@pytest.fixture
def corpus(documents):
    """Build synthetic documents with one line common to all and others shared by a few."""
    template = "In every document.\nShared line {}\nShared line {}\nOwn line number {}"
    return documents(
        [(n, template.format(n % 150, n * 7 % 400, n)) for n in range(300)]
    )


def test_handles_hot_key_with_split_lookups(corpus, nothing_broadcast, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_LANE", 100)
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 200)
    assert_deduplicated(deduplicate_lines(corpus), corpus)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, corpus, tmp_path):
    index = LineIndex.build(corpus.filter("doc_id >= 290"), shards=3)
    index = index.insert(corpus.filter("doc_id < 290"))
    assert_deduplicated(index.deduplicate(corpus), corpus)

    index.delete(corpus.filter("doc_id < 120")).save(str(tmp_path))
    index, remaining_df = LineIndex.load(spark, str(tmp_path)), corpus.filter(
        "doc_id >= 120"
    )
    assert_deduplicated(index.deduplicate(remaining_df), remaining_df)
    assert_same_rows(index.counts, LineIndex.build(remaining_df).counts)
    occupied_slots = sum(
        np.count_nonzero(np.frombuffer(f.slots, "<u2")) for f in index.filters.collect()
    )
    assert occupied_slots == index.counts.filter("documents >= 2").count()


def test_index_adds_shards_when_over_capacity(corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 50)
    index = LineIndex.build(corpus.limit(0)).insert(corpus)
    assert index.shards > 10
    assert_deduplicated(index.deduplicate(corpus), corpus)


def test_empty_input_returns_no_rows(documents):
    assert deduplicate_lines(documents([])).isEmpty()
