"""Tests for tokenization against direct encoding and for packing against sequential best fit."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from canvass.llm import texts, tokenizing
from canvass.llm.packing import assemble_sequences, pack_best_fit
from canvass.llm.tokenizing import token_pieces
from canvass.workspace import materialize
from tests.comparison import to_sorted_rows
from tests.llm import naive
from tests.llm.conftest import EDGE_CASE_ROWS

PIECES_SCHEMA = "doc_id long, piece int, length long"
# Synthetic text where word-by-word encoding could differ from encoding the full text.
EDGE_CASE_TEXT = "It's 's\u0301 \u0301e ΟΔΟΣ 12,5 \xa0 <|endoftext|>x"


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_pieces_match_full_text_encoding(documents, name, by_word, monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 50)
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 20)
    rows = [row[:2] for row in EDGE_CASE_ROWS] + [
        (20, EDGE_CASE_TEXT),
        (21, "a " * 255),
        (22, "a " * 256),
    ]
    pieces_df = token_pieces(
        documents(rows), naive.tokenizer_file(name), 256, 0, by_word
    )
    checksums_df = pieces_df.withColumn("token_ids", F.crc32("token_ids"))
    assert to_sorted_rows(checksums_df) == to_sorted_rows(naive.pieces(rows, 256, name))


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in to_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize(
    "draw",
    [
        pytest.param(
            lambda rng: min(int(rng.lognormvariate(4, 1)) + 1, 256), id="long tail"
        ),
        pytest.param(
            lambda rng: rng.choice([90, 90, rng.randint(1, 256)]), id="one hot length"
        ),
        pytest.param(lambda rng: 1, id="all tiny"),
    ],
)
def test_packing_is_valid_and_within_one_percent_of_sequential_best_fit(
    table, draw, many_ranges
):
    rng = random.Random(3)
    rows = [(n, 0, draw(rng)) for n in range(1500)]
    packed_df = materialize(pack_best_fit(table(PIECES_SCHEMA, rows), 256))
    assert to_sorted_rows(packed_df.select("doc_id", "piece", "length")) == rows
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 256
    assert len(lengths) <= 1.01 * naive.best_fit_decreasing(
        [row[2] for row in rows], 256
    )


def test_packing_picks_best_fit_and_preserves_clashing_columns(table):
    lengths = {1: 8, 2: 7, 3: 6, 4: 4, 5: 3, 6: 2}
    pieces_df = table(PIECES_SCHEMA, [(doc_id, 0, n) for doc_id, n in lengths.items()])
    extra_columns = {
        name: F.lit("mine") for name in ("id", "size", "rank", "row", "offset")
    }
    packed_pdf = pack_best_fit(pieces_df.withColumns(extra_columns), 10).toPandas()
    assert sorted(packed_pdf.groupby("sequence_id").doc_id.agg(sorted)) == [
        [1, 6],
        [2, 5],
        [3, 4],
    ]
    assert (packed_pdf[["id", "size", "rank", "row"]] == "mine").all(axis=None)


def test_sequence_assembly_round_trips_edge_case_rows(odd_docs):
    pieces_df = token_pieces(odd_docs, naive.tokenizer_file(), 2048, 0, by_word=True)
    unpacked = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * stop]))
        for row in assemble_sequences(pack_best_fit(pieces_df, 2048)).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert to_sorted_rows(unpacked) == to_sorted_rows(
        pieces_df.select("doc_id", "token_ids")
    )


def test_empty_input_returns_no_sequences(table):
    assert pack_best_fit(table(PIECES_SCHEMA, []), 10).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(table, length):
    with pytest.raises(ValueError, match="1 to 10"):
        pack_best_fit(table(PIECES_SCHEMA, [(1, 0, length)]), 10)
