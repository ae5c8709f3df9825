"""Main-text extraction using the line-block distribution function (Chen Xin, 2010).

With the markup stripped, a page is a list of lines, many of them blank or short. Summing their
lengths over a sliding window gives a text density that rises sharply where an article begins and
drops where it ends. The text in between is kept. Pages are independent, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from canvass.llm.html_lines import Line, extract_lines
from canvass.llm.texts import map_texts, sanitized_text


class _Region(NamedTuple):
    """A text-dense region: its start, longest line, exclusive end and character count."""

    surge: int
    peak: int
    dive: int
    chars: int


@dataclass(frozen=True)
class LineBlocks:
    """Extracts main text based on the character count of each block of ``window`` lines.

    A region starts where a block reaches ``surge_chars``, or the page's maximum if that is lower.
    It ends at the first blank line whose block is below ``dive_chars``. Lines with a link density
    above ``link_share`` are treated as navigation. A region outside the largest region's container
    is kept only if it has the same nesting depth and at least ``sequel_share`` of its size.
    """

    window: int = 3
    surge_chars: int = 160
    dive_chars: int = 80
    link_share: float = 0.7
    sequel_share: float = 0.25

    def main_text(self, html: str) -> str:
        lines = self._candidates(extract_lines(html))
        regions = self._article(lines, list(self._regions(lines)))
        article_lines = (
            line for region in regions for line in lines[region.surge : region.dive]
        )
        return "\n".join(line.text for line in article_lines if line.text)

    def _candidates(self, lines: Sequence[Line]) -> list[Line]:
        """Drop navigation lines and blank those outside ``<article>`` or ``<main>``, if present."""
        content_lines = []
        for is_link_dense, group in groupby(
            lines, lambda line: line.link_share > self.link_share
        ):
            run = list(group)
            if not is_link_dense or len(run) == 1 and (run[0].scope or run[0].heading):
                content_lines += run
        max_scope = max((line.scope for line in content_lines), default=0)
        return [
            line if line.scope == max_scope else Line(line.depth)
            for line in content_lines
        ]

    def _regions(self, lines: Sequence[Line]) -> Iterator[_Region]:
        lengths = [len(line.text) for line in lines]
        block_sizes = [sum(lengths[i : i + self.window]) for i in range(len(lines))]
        threshold = min(self.surge_chars, max(block_sizes, default=0)) or 1
        end = 0
        for i, block_size in enumerate(block_sizes):
            if i < end or block_size < threshold:
                continue
            longest_idx = lengths.index(max(lengths[i : i + self.window]), i)
            start = _find_region_start(lines, longest_idx, end)
            end = longest_idx
            while end < len(lines) and (
                lengths[end] or block_sizes[end] >= self.dive_chars
            ):
                end += 1
            region_lengths = lengths[start:end]
            yield _Region(
                start,
                start + region_lengths.index(max(region_lengths)),
                end,
                sum(region_lengths),
            )

    def _article(
        self, lines: Sequence[Line], regions: Sequence[_Region]
    ) -> Iterator[_Region]:
        """Yield the article's regions, excluding text-dense but unlabelled notices and comments."""
        if not regions:
            return
        main_region = max(regions, key=lambda region: region.chars)
        container = _find_container(lines, main_region.peak)
        for region in regions:
            is_same_depth = lines[region.peak].depth == lines[main_region.peak].depth
            is_continuation = (
                is_same_depth and region.chars >= self.sequel_share * main_region.chars
            )
            if is_continuation or region.peak in container:
                yield region


def _find_region_start(lines: Sequence[Line], peak: int, min_start: int) -> int:
    """Scan back from ``peak`` to just after a blank line, or to the headings above that blank."""
    start = peak
    while start > min_start and lines[start - 1].text:
        start -= 1
    if not lines[start].heading:
        while start > min_start and not lines[start - 1].text:
            start -= 1
        while start > min_start and lines[start - 1].heading:
            start -= 1
    return start


def _find_container(lines: Sequence[Line], peak: int) -> range:
    """Return the line range of the innermost container of line ``peak`` and a preceding ``h1``.

    Without a preceding ``h1``, use the innermost container shared with any other text.
    """
    depths = [line.depth for line in lines]
    min_depths_above = list(accumulate(reversed(depths[: peak + 1]), min))
    common_depths = [*reversed(min_depths_above[1:]), *accumulate(depths[peak:], min)]
    headline_depths = [
        common_depths[i] for i in range(peak) if lines[i].heading == "h1"
    ]
    text_depths = [
        depth for i, depth in enumerate(common_depths) if lines[i].text and i != peak
    ]
    container_depth = max(headline_depths or text_depths, default=0)
    line_indices = [
        i for i, depth in enumerate(common_depths) if depth >= container_depth
    ]
    return range(line_indices[0], line_indices[-1] + 1)


def extract_main_text(
    pages: DataFrame, extractor: LineBlocks = LineBlocks()
) -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and article-less pages produce an empty string, and malformed markup
    is parsed on a best-effort basis. All rows are preserved, including duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extractor.main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", map_texts(extract_batch, sanitized_text("html"), "string")
    )
