"""Detect credentials in documents, including those inside nested encodings.

Each text is scanned as is, then again at every layer produced by a worklist of URL, Unicode, base64
and decompression decoders. Findings are mapped back to code point offsets in the original text.
Documents are processed independently, so no shuffle is needed. A vectorised regex prefilter selects
the candidate documents for each rule and decoder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from canvass.llm.decoding import ENCODING_PATTERNS, decode_layers
from canvass.llm.texts import map_texts, sanitized_text

UNDECODED = "undecoded"
# Limit on decoded characters per text: a fixed base plus a multiple of the input length.
BASE_BUDGET, BUDGET_PER_CHAR = 2**24, 32

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, route: array<string>>>"
)


class Rule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Reports leftmost non-overlapping matches whose capture ``group`` has at least ``least_chars``
    characters. The pattern must be compatible with both Python and RE2.
    """

    kind: str
    pattern: str
    least_chars: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.least_chars
        )


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_chars=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace a ``secrets`` column of findings, sorted by start offset and rule order.

    Each finding has a ``kind``, the ``start`` and ``end`` (exclusive) code point offsets of the
    full match, and a ``route`` listing the decoders applied, which is empty for plain text. Null
    and empty texts have no findings. All rows are preserved, including duplicates.

    A text that exceeds its decoding budget, such as a decompression bomb, is never treated as
    clean: the entire text is reported as one ``undecoded`` finding, alongside any earlier findings.
    """
    result_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        rule_mask = _match_patterns(texts, (rule.pattern for rule in rules))
        decoder_mask = _match_patterns(texts, ENCODING_PATTERNS.values())
        findings = [[]] * len(texts)
        for row in np.flatnonzero(rule_mask.any(axis=1) | decoder_mask.any(axis=1)):
            plaintext_rules = compress(rules, rule_mask[row])
            decoders = compress(ENCODING_PATTERNS, decoder_mask[row])
            findings[row] = _scan_text(
                texts[row].as_py(), rules, plaintext_rules, list(decoders)
            )
        return pa.array(findings, result_type)

    return docs.withColumn(
        "secrets", map_texts(scan_batch, sanitized_text(), _FINDINGS_SCHEMA)
    )


def _match_patterns(texts: pa.Array, patterns: Iterable[str]) -> np.ndarray:
    """Return a boolean match matrix with one row per text and one column per pattern."""
    return np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern in patterns]
    )


def _scan_text(
    text: str,
    rules: Sequence[Rule],
    plaintext_rules: Iterable[Rule],
    decoders: Sequence[str],
) -> list[tuple]:
    routes = {
        (rule.kind, *span): () for rule in plaintext_rules for span in rule.spans(text)
    }
    for layer, within_budget in decode_layers(
        text, decoders, BASE_BUDGET + BUDGET_PER_CHAR * len(text)
    ):
        for rule in rules:
            for span in rule.spans(layer.text):
                routes.setdefault((rule.kind, *layer.origin(*span)), layer.route)
        if not within_budget:
            routes[UNDECODED, 0, len(text)] = layer.route
    kinds = [*(rule.kind for rule in rules), UNDECODED]
    findings = sorted(
        routes, key=lambda finding: (finding[1], kinds.index(finding[0]), finding[2])
    )
    return [(*finding, routes[finding]) for finding in findings]
