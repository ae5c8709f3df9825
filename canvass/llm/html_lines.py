"""Strip markup and boilerplate from a page, producing lines whose spacing reflects its layout."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center div main section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary"
    " table th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice popup promo related replies share sidebar social sponsor"
    " sponsored subscribe".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar", which only describe adjacent or nested content.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")


class Line(NamedTuple):
    """A block of text nested inside ``depth`` containers.

    ``scope`` is 2 inside ``<article>``, 1 inside ``<main>``, and 0 elsewhere. ``heading`` is the
    enclosing heading tag, if any.
    """

    depth: int
    text: str = ""
    link_share: float = 0.0
    scope: int = 0
    heading: str = ""


class _Fragment(NamedTuple):
    """Text between two tags, or a container boundary (``edge`` is 1 on open and -1 on close)."""

    line_no: int
    text: str = ""
    in_link: bool = False
    scope: int = 0
    heading: str = ""
    edge: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    is_furniture: bool
    start: int
    stop: int = 0
    holds_blocks: bool = False
    holds_headline: bool = False


def extract_lines(html: str) -> list[Line]:
    """Return the non-boilerplate text blocks, with a blank line at each container boundary."""
    stripper = _BoilerplateStripper()
    stripper.feed(html)
    stripper.close()
    lines, depth = [], 0
    for _, group in groupby(stripper.content(), lambda fragment: fragment.line_no):
        fragments = list(group)
        first = fragments[0]
        if first.edge:
            lines.append(Line(min(depth, depth + first.edge)))
            depth += first.edge
        elif text := " ".join("".join(part.text for part in fragments).split()):
            link_chars = sum(
                len(part.text.strip()) for part in fragments if part.in_link
            )
            lines.append(
                Line(depth, text, link_chars / len(text), first.scope, first.heading)
            )
    return lines


class _BoilerplateStripper(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._fragments: list[_Fragment] = []
        self._open: list[_Element] = []
        self._depth: Counter[str] = Counter()
        self._furniture: list[_Element] = []
        self._headings = [""]
        self._line_no = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_up_to("p")
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self._open
                and self._open[-1].tag == tag
            ):
                self._close_innermost()
            if self._open and not self._open[-1].holds_blocks:
                self._open[-1].holds_blocks = True
                self._mark_edge(self._open[-1], 1)
        self._line_no += tag in _BLOCK_TAGS or tag == "br"
        if tag not in _VOID_TAGS:
            element = _Element(
                tag, self._is_furniture(tag, attrs), len(self._fragments)
            )
            element.holds_headline = tag in ("h1", "main")
            self._open.append(element)
            self._depth[tag] += 1
            if tag in _HEADING_TAGS:
                self._headings.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close_up_to(tag)

    def handle_data(self, data: str) -> None:
        scope = 2 if self._depth["article"] else min(self._depth["main"], 1)
        self._fragments.append(
            _Fragment(
                self._line_no, data, self._depth["a"] > 0, scope, self._headings[-1]
            )
        )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some Python versions raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def content(self) -> list[_Fragment]:
        """Return the fragments outside boilerplate elements.

        An element containing the headline and most of the text is kept as a page wrapper regardless
        of its name, for example a page-wide form or an unclosed menu.
        """
        while self._open:
            self._close_innermost()
        char_offsets = [0]
        for fragment in self._fragments:
            char_offsets.append(char_offsets[-1] + len(fragment.text))
        sizes = [
            char_offsets[elem.stop] - char_offsets[elem.start]
            for elem in self._furniture
        ]
        non_text_chars = sum(
            size
            for elem, size in zip(self._furniture, sizes)
            if elem.tag in _NON_TEXT_TAGS
        )
        wrapper_threshold = (char_offsets[-1] - non_text_chars) / 2
        content_fragments, cursor = [], 0
        for elem, size in sorted(
            zip(self._furniture, sizes), key=lambda pair: pair[0].start
        ):
            if elem.tag in _NON_TEXT_TAGS or not (
                elem.holds_headline and size > wrapper_threshold
            ):
                content_fragments += self._fragments[cursor : elem.start]
                cursor = max(cursor, elem.stop)
        return content_fragments + self._fragments[cursor:]

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _NON_TEXT_TAGS:
            return True
        if tag in ("html", "body", "main"):
            return False
        matched_keywords = {tag} & _BOILERPLATE_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                tokens = _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", value))
                matched_keywords |= _BOILERPLATE_KEYWORDS.intersection(
                    map(str.lower, tokens)
                )
            elif (
                name == "hidden"
                or name == "style"
                and "display:none" in _normalize_style(value)
            ):
                return True
        if self._depth["article"]:
            # An article's header contains its headline; a nested article is a user comment.
            return tag == "article" or bool(matched_keywords - {"header"})
        return bool(matched_keywords)

    def _close_up_to(self, tag: str) -> None:
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._depth[element.tag] -= 1
        if element.tag in _HEADING_TAGS:
            self._headings.pop()
        self._line_no += element.tag in _BLOCK_TAGS
        if element.holds_blocks:
            self._mark_edge(element, -1)
        element.stop = len(self._fragments)
        if element.is_furniture:
            self._furniture.append(element)
        if element.holds_headline and self._open:
            self._open[-1].holds_headline = True

    def _mark_edge(self, element: _Element, edge: int) -> None:
        """Record a container boundary, except inside an article, whose text stays contiguous."""
        if (
            element.tag == "article"
            or element.tag in _CONTAINER_TAGS
            and not self._depth["article"]
        ):
            self._fragments.append(_Fragment(self._line_no + 1, edge=edge))
            self._line_no += 2


def _normalize_style(style: str | None) -> str:
    return (style or "").replace(" ", "").lower()
