"""Vectorised work on texts inside tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A slice holds this much text, or one longer text. It bounds the working memory of a task.
SLICE_BYTES = 4 * 2**20


def sanitized_text(name: str = "text") -> Column:
    """The text column with null as empty, and U+FFFD in place of bytes that are not UTF-8."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def release_memory() -> None:
    """Workers are reused, and Arrow would keep the memory of the largest step that one ever ran."""
    pa.default_memory_pool().release_unused()


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(start, stop)
        release_memory()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The non-empty batches, cut by the size of their ``text`` column."""
    return (
        batch[part]
        for batch in batches
        if len(batch)
        for part in _iter_slices(batch["text"])
    )


def map_texts(
    step: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply a function of Arrow arrays to a column of non-null texts, slice by slice."""

    def over_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([step(batch[part]) for part in _iter_slices(batch)])

    return F.arrow_udf(over_slices, result_type)(texts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, in order, and the number of words in each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def word_count(texts: Column) -> Column:
    """The number of words between ASCII white space."""
    return map_texts(lambda batch: pa.array(split_words(batch)[1]), texts, "long")


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each length n, concatenated."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce consecutive runs of the given lengths; an empty run gives 0."""
    filled = lengths > 0
    reduced = operation.reduceat(values, (np.cumsum(lengths) - lengths)[filled])
    result = np.zeros(len(lengths), reduced.dtype)
    result[filled] = reduced
    return result


def shingle_hashes(
    texts: pa.Array, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``width`` words, and the number of those in each text.

    A to Z are lower-cased and words joined by one space. A text of fewer words is one shingle,
    and a text without words has none.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " "
    )
    data = joined[0].as_buffer().to_pybytes()
    word_starts = np.append(
        0, np.cumsum(pc.binary_length(words).to_numpy() + 1, dtype=np.int64)
    )

    shingles = np.maximum(counts - width + 1, counts > 0)
    first = np.repeat(np.cumsum(counts) - counts, shingles) + positions_in_runs(
        shingles
    )
    after = first + np.repeat(np.minimum(counts, width), shingles)
    spans = map(
        slice, memoryview(word_starts[first]), memoryview(word_starts[after] - 1)
    )
    hashes = map(xxhash.xxh64_intdigest, map(data.__getitem__, spans), repeat(seed))
    return np.fromiter(hashes, np.uint64, len(first)), shingles
