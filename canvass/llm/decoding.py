"""Recursively decode nested encodings in a text, mapping each layer back to source offsets."""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import zstandard

# Minimum length of a text that can contain a secret.
_MIN_CHARS = 16
_HEX = "[0-9A-Fa-f]"
# Invisible characters that can obfuscate a secret, and the full-width forms of ASCII.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_FULL_WIDTH = "\uff01-\uff5e"

# Detection pattern for each encoding. The patterns are compatible with both Python and RE2.
ENCODING_PATTERNS = {
    "url": rf"%[C-Fc-f]{_HEX}(?:%[89ABab]{_HEX}){{1,3}}|%{_HEX}{{2}}",
    "unicode": rf"[\\%]u{_HEX}{{4}}|\\U0000{_HEX}{{4}}|\\x{_HEX}{{2}}|\\[\\/\"']"
    rf"|&(?:#[0-9]{{1,7}}|#[xX]{_HEX}{{1,6}}|[a-z]{{2,8}});|[{_INVISIBLE}{_FULL_WIDTH}]",
    "base64": r"[A-Za-z0-9+/_-]{22,}",
    "mime": r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+",
}
_COMPILED_PATTERNS = {
    name: re.compile(pattern) for name, pattern in ENCODING_PATTERNS.items()
}

# Magic bytes and a size-limited decompressor for each compression format.
_MAGIC = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    "|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\\(\xb5/\xfd)"
)
_DECOMPRESSORS: dict[str, Callable[[bytes, int], bytes]] = {
    "gzip": lambda data, limit: zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(
        data, limit
    ),
    "zlib": lambda data, limit: zlib.decompressobj().decompress(data, limit),
    "bzip2": lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    "xz": lambda data, limit: lzma.LZMADecompressor(memlimit=2**27).decompress(
        data, limit
    ),
    "zstd": lambda data, limit: zstandard.ZstdDecompressor()
    .stream_reader(data)
    .read(limit),
}
_PRINTABLE_RUN = re.compile(rb"[\t\n\r\x20-\x7e]{%d}" % _MIN_CHARS)


class DecodedLayer(NamedTuple):
    """A decoded text, the source span of each character, and the decoders applied.

    Payloads that are not valid UTF-8 are stored as one character per byte.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    route: tuple[str, ...] = ()

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to its span in the original text."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def derive(
        self, decoder: str, text: str, first_pos: np.ndarray, last_pos: np.ndarray
    ) -> DecodedLayer:
        """Create a child layer whose characters map to ``first_pos`` through ``last_pos`` here."""
        return DecodedLayer(
            text, self.starts[first_pos], self.ends[last_pos], (*self.route, decoder)
        )


def decode_layers(
    text: str, encodings: Collection[str], budget: int
) -> Iterator[tuple[DecodedLayer, bool]]:
    """Yield the decoded layers of a text breadth-first, starting with the detected ``encodings``.

    Decoding continues until no new layer is found. A layer with the same text and source span as an
    earlier one is skipped: it results from a cycle or the same decoders in another order. Each
    layer is paired with a flag for whether it fits the ``budget`` of decoded characters. Iteration
    stops after the first layer that does not.
    """
    positions = np.arange(len(text) + 1, dtype=np.int32)
    queue = deque([DecodedLayer(text, positions[:-1], positions[1:])])
    seen = set()
    while queue:
        parent = queue.popleft()
        for layer in _decode_inner_layers(
            parent, ENCODING_PATTERNS if parent.route else encodings, budget + 1
        ):
            budget -= len(layer.text)
            if budget < 0:
                yield layer, False
                return
            if len(layer.text) < _MIN_CHARS:
                continue
            if (state := (layer.text, layer.origin(0, len(layer.text)))) not in seen:
                seen.add(state)
                queue.append(layer)
                yield layer, True


def _decode_inner_layers(
    layer: DecodedLayer, encodings: Collection[str], max_bytes: int
) -> Iterator[DecodedLayer]:
    for encoding in encodings:
        if encoding in ("url", "unicode"):
            yield from _unescape_lines(layer, encoding)
        else:
            for token in _COMPILED_PATTERNS[encoding].finditer(layer.text):
                yield from _decode_base64_payloads(layer, token)
    if layer.route:
        yield from _decompress_streams(layer, max_bytes)


def _unescape_lines(layer: DecodedLayer, encoding: str) -> Iterator[DecodedLayer]:
    """Yield each line that contains ``encoding`` escapes, with one level of escaping removed."""
    text = layer.text
    pattern = _COMPILED_PATTERNS[encoding]
    stop = 0
    while match := pattern.search(text, stop):
        start = text.rfind("\n", 0, match.start()) + 1
        stop = text.find("\n", match.end())
        stop = len(text) if stop < 0 else stop
        keep_mask = np.ones(stop - start, bool)
        last_pos = np.arange(start, stop)
        parts, cursor = [], start
        for escape in pattern.finditer(text, start, stop):
            character = _unescape(escape[0])[:1]
            parts += [text[cursor : escape.start()], character]
            offset = escape.start() - start
            cursor = escape.end()
            keep_mask[offset + len(character) : cursor - start] = False
            last_pos[offset] = cursor - 1
        decoded = "".join([*parts, text[cursor:stop]])
        yield layer.derive(
            encoding, decoded, np.flatnonzero(keep_mask) + start, last_pos[keep_mask]
        )


def _unescape(escape: str) -> str:
    if len(escape) == 1:
        return "" if escape in _INVISIBLE else unicodedata.normalize("NFKC", escape)
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[1] in "uUx":
        return chr(int(escape[2:], 16))
    if escape[0] == "%":
        return unquote(escape, "latin-1" if len(escape) == 3 else "utf-8")
    return escape[1]


def _decode_base64_payloads(
    layer: DecodedLayer, token: re.Match[str]
) -> Iterator[DecodedLayer]:
    """Decode a token at all four alignments, since it may have an unrelated prefix."""
    codes = np.frombuffer(token[0].encode(), np.uint8)
    digit_positions = np.flatnonzero(codes > ord(" "))
    for offset in range(4):
        positions = digit_positions[offset:]
        digits = codes[
            positions[: len(positions) - (len(positions) % 4 == 1)]
        ].tobytes()
        payload = base64.urlsafe_b64decode(digits + b"==")
        try:
            text = payload.decode()
            first_bytes = np.flatnonzero(
                np.frombuffer(payload, np.uint8) & 0xC0 != 0x80
            )
        except UnicodeDecodeError:
            text, first_bytes = payload.decode("latin-1"), np.arange(len(payload))
            if not (_PRINTABLE_RUN.search(payload) or _MAGIC.match(text)):
                continue
        last_bytes = np.append(first_bytes[1:], len(payload)) - 1
        first_pos = positions[first_bytes * 4 // 3]
        last_pos = positions[(last_bytes * 8 + 7) // 6]
        yield layer.derive(
            "base64", text, first_pos + token.start(), last_pos + token.start()
        )


def _decompress_streams(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decompress each embedded stream. Every output character maps to the stream's full span."""
    for magic in _MAGIC.finditer(layer.text):
        stream = layer.text[magic.start() :].encode("latin-1", "replace")
        try:
            payload = _DECOMPRESSORS[magic.lastgroup](stream, max_bytes)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            continue
        try:
            text = payload.decode("utf-8" if len(payload) < max_bytes else "latin-1")
        except UnicodeDecodeError:
            text = payload.decode("latin-1")
        span = layer.origin(magic.start(), len(layer.text))
        starts, ends = (np.broadcast_to(np.int32(offset), len(text)) for offset in span)
        yield DecodedLayer(text, starts, ends, (*layer.route, magic.lastgroup))
