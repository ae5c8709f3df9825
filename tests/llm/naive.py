"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import xxhash
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    lowercase_words = [word.lower() for word in words(text)]
    starts = (
        range(max(len(lowercase_words) - shingle_size + 1, 1))
        if lowercase_words
        else ()
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(lowercase_words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: Sequence[int], max_distance: int = 4) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(values), -1)
    for start in range(len(values)):
        frontier = [start] if labels[start] < 0 else []
        while frontier:
            is_neighbour = (
                np.bitwise_count(values ^ values[frontier.pop()]) <= max_distance
            )
            new_neighbours = np.flatnonzero(is_neighbour & (labels < 0))
            labels[new_neighbours] = start
            frontier += new_neighbours.tolist()
    return labels.tolist()


def mix_targets(
    sizes: Mapping[str | None, int], max_repeats: int = 3
) -> dict[str | None, float]:
    """Compute the target size of each source, cycling through weights 1, 2 and 3.

    The excess from sources capped at ``max_repeats`` is redistributed until none remains.
    """
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets: dict[str | None, float] = {}
    while weights:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = [
            source for source in shares if shares[source] > max_repeats * sizes[source]
        ]
        if not capped:
            return targets | shares
        for source in capped:
            targets[source] = max_repeats * sizes[source]
            del weights[source]
    return targets


def tokenizer_file(filename: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pieces(
    rows: Sequence[tuple], capacity: int, tokenizer_name: str = WORD_TOKENIZER
) -> Iterator[tuple]:
    """Tokenize ``(doc_id, text)`` rows, yielding ``(doc_id, piece, start, length, checksum)``."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=capacity) - length)
    return len(free_space)


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_neighbours(
    vectors: Mapping[int, Sequence[float]], query_id: int, k: int = 10
) -> list[tuple]:
    """Return ``(query_id, rank, vec_id, distance)`` for the ``k`` nearest other vectors."""
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    query = np.array(vectors[query_id], np.float64)
    distances = [
        float(np.sqrt(((query - vectors[vec_id]) ** 2).sum()))
        for vec_id in candidate_ids
    ]
    nearest = sorted(zip(distances, candidate_ids))[:k]
    return [
        (query_id, rank, vec_id, score)
        for rank, (score, vec_id) in enumerate(nearest, 1)
    ]
