"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canvass.llm.texts import (
    positions_in_runs,
    reduce_runs,
    release_memory,
    slice_batches,
    split_words,
    sanitized_text,
)

# A task clears its cache of encoded words once it exceeds this many entries.
CACHED_WORDS = 1_000_000

# Latin-1 letters, which are unchanged by Unicode normalisation, and common trailing punctuation.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_CLOSING_MARKS = ".,;:!?"
_PROBE_TEXT = "Déjà  VU, isn't it?!\n12 apples."
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document is tokenized in full, terminated with ``eos_id`` and stored as little-endian
    uint32 values. Only documents longer than ``max_length`` are split, into full-length pieces and
    a remainder. Null and empty texts produce only ``eos_id``. Every row is treated as a document,
    including duplicates and rows with null IDs.

    ``by_word`` caches the encoding of each distinct word, which is several times faster. It is
    exact for tokenizers that discard whitespace and merge only within runs of letters or runs of
    non-letters. This is checked on a probe text, and tokenizers that fail the check are rejected.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or (_WordEncoder if by_word else _TextEncoder)(
                tokenizer_json.value
            )
            ids, lengths = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, lengths + 1, max_length
            )
        del encoder
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs in input order and the token count per text."""
        id_lists = _to_arrow_id_lists(map(self._ids, texts.to_pylist()))
        return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()

    def _ids(self, text: str) -> list[int]:
        # Avoid the batch API, which would start one thread per CPU core in every task.
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder(_TextEncoder):
    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._spelling = {
            ord(letter): self._as_merges_see(letter) for letter in _PLAIN_LETTERS
        }
        self._forget()
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._ids(_PROBE_TEXT):
            raise ValueError("This tokenizer cannot be applied word by word.")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > CACHED_WORDS:
            self._forget()
        words, word_counts = split_words(texts)
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        cache_indices = self._learnt(dict_encoded.dictionary)
        id_lists = self._lists.take(cache_indices[dict_encoded.indices.to_numpy()])
        lengths = reduce_runs(np.add, id_lists.value_lengths().to_numpy(), word_counts)
        return id_lists.flatten().to_numpy(), lengths

    def _learnt(self, unique_words: pa.Array) -> np.ndarray:
        """Encode and cache any missing words, then return each word's cache index."""
        # Build the hash table on the batch's words, which are far fewer than the cached words.
        word_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1, np.int32)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._lists = pa.concat_arrays([self._lists, self._encode_words(new_words)])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._lists = pa.array([], pa.string()), _to_arrow_id_lists([])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words, passing plain letters directly to the model at a third of the cost."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        encode_suffix = cache(self._ids)

        def encode_word(word: str) -> list[int]:
            suffix = word.lstrip(_PLAIN_LETTERS)
            if suffix.strip(_CLOSING_MARKS):
                return self._ids(word)
            letters = word.removesuffix(suffix).translate(char_map)
            return [token.id for token in tokenize(letters)] + encode_suffix(suffix)

        return _to_arrow_id_lists(
            map(encode_word, words.to_numpy(zero_copy_only=False))
        )

    def _as_merges_see(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter


def _to_arrow_id_lists(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.array(offsets), np.array(ids))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = positions_in_runs(piece_counts)
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_length, max_length
    )
    offsets = np.append(0, np.cumsum(piece_lengths)) * 4
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_indices), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )
