"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F

from canvass.llm import texts
from canvass.llm.rows import repeat_rows
from tests.comparison import to_sorted_rows
from tests.llm import naive
from tests.llm.conftest import EDGE_CASE_ROWS


def test_split_words_splits_on_ascii_whitespace_only():
    samples = [text or "" for _, text, _ in EDGE_CASE_ROWS] + [
        "\x0ba\x0cb\rc\x1cd\x85e "
    ]
    words, counts = texts.split_words(pa.array(samples))
    assert counts.tolist() == [len(naive.words(text)) for text in samples]
    assert words.cast(pa.binary()).to_pylist() == [
        w for text in samples for w in naive.words(text)
    ]


def test_slice_batches_preserves_all_rows_without_splitting_long_text(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    samples = ["abc", "", "x" * 50, "def", "ghijk", "lmnop", "q"]
    slices = list(texts.slice_batches([pa.record_batch({"text": samples})]))
    assert len(slices) > 2
    assert [text for batch in slices for text in batch["text"].to_pylist()] == samples


def test_invalid_utf8_does_not_fail_task(spark):
    invalid_df = spark.range(1).select(
        F.lit(b"one \xff\xfe two").cast("string").alias("text")
    )
    assert invalid_df.select(texts.word_count(texts.sanitized_text())).first() == (3,)


def test_repeat_rows_handles_zero_one_and_large_counts(table):
    counts_df = table(
        "name string, n long", [("none", 0), ("one", 1), ("many", 10_000)]
    )
    expected = [("many", n) for n in range(10_000)] + [("one", 0)]
    assert to_sorted_rows(repeat_rows(counts_df, "n")) == expected
