"""Strip HTML markup, producing lines of text with blank lines at layout boundaries.

Source line breaks are meaningless in minified pages, so each text block becomes a line and container boundaries
become blank lines. Text inside elements that the markup identifies as boilerplate is also removed.
"""

from __future__ import annotations

import html
import operator
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from claimwing.llm.extraction.roles import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    COMMENTS_HEADING,
    VOID_TAGS,
    Role,
    parse_attributes,
    classify_element,
)

LINES_SCHEMA = "array<struct<text: string, weight: bigint, prominence: int>>"

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
    | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?P<rest>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# A trailing slash in an unquoted attribute value, as in `href=/news/`, does not make the tag self-closing.
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])[^\s="']*/\Z""")

# Python refuses to parse integers with thousands of digits, and such values are not valid code points anyway.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Maps a start tag to the open tags it implicitly closes. `p` is handled separately, since any block tag closes it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Number of blank lines on each side of an article, a multi-line container and a single-line container.
_ARTICLE_MARGIN = 3
_BOX_MARGIN = 2
_WRAPPER_MARGIN = 1

# Minimum number of characters for suspected boilerplate to be treated as an article wrapper instead.
_WRAPPER_CHARS = 300

# These elements are menus if they contain only links: at least `_MENU_LINES` lines, or one in a non-article `div`.
_MENU_TAGS = {"div", "section", "ul", "ol"}
_MENU_LINES = 3

# `main` is never nested in these elements, so its start tag closes any that were left open.
_OUTSIDE_MAIN = ("header", "nav", "aside")


class Line(NamedTuple):
    """A line of text with its weight (its length, or zero if it is mostly links) and prominence score.

    Prominence is 2 inside an article element, otherwise 1 inside the main content area, plus 1 for a headline.
    """

    text: str = ""
    weight: int = 0
    prominence: int = 0


# Placeholder for a removed menu line. It has no content but preserves the distance between the surrounding lines.
SPACER = Line(" ")


def strip_markup(source: str) -> list[Line]:
    """Convert HTML to lines of text, tolerating malformed markup."""
    page, position = _PageState(), 0
    for token in _MARKUP.finditer(source):
        page.add_text(source[position : token.start()])
        if token["end"]:
            page.end(token["tag"].lower())
        elif token["tag"]:
            page.start(token["tag"].lower(), token["attributes"])
        elif (token["raw"] or "").lower() == "title":
            page.title = page.title or _normalise_whitespace(
                _decode_entities(token["rest"].partition(">")[2])
            )
        position = token.end()
    page.add_text(source[position:])
    return page.finish()


def _decode_entities(source: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", source))


def _normalise_whitespace(text: str) -> str:
    return b" ".join(text.encode().split()).decode()


@dataclass
class _Element:
    tag: str
    role: Role
    style: str
    first_line: int
    gap_before: int
    last_box: tuple[str, int] | None = None
    first_reply: int | None = None


class _LineStats(NamedTuple):
    """Totals for a range of lines: weight, headlines, lines in an article element, and lines that are not link-only."""

    weight: int = 0
    n_headlines: int = 0
    n_declared: int = 0
    n_unlinked: int = 0


class _PageState:
    """Parser state: emitted lines, the gap and cumulative stats before each, and open elements by tag and role."""

    def __init__(self) -> None:
        self.title = ""
        self._lines: list[Line] = []
        self._gaps = [0]
        self._tallies = [_LineStats()]
        self._open = [_Element("", Role.PLAIN, "", 0, 0)]
        self._inside: Counter[str | Role] = Counter()
        self._parts: list[str] = []
        self._n_linked = 0
        self._has_unlinked = False
        self._last_boxed = (0, 0)

    def add_text(self, source: str) -> None:
        if source and not self._inside[Role.FURNITURE]:
            self._parts.append(text := _decode_entities(source))
            if self._inside[Role.LINK]:
                self._n_linked += len(text.strip())
            else:
                self._has_unlinked = self._has_unlinked or any(map(str.isalnum, text))

    def start(self, tag: str, source: str) -> None:
        if tag in BLOCK_TAGS:
            for tag_to_close in ("p", *_OUTSIDE_MAIN) if tag == "main" else ("p",):
                self.end(tag_to_close)
            while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
        if tag in VOID_TAGS or (
            source.endswith("/")
            and tag not in BLOCK_TAGS
            and _SELF_CLOSING.search(source)
        ):
            self.add_text(" " if tag == "br" else "")
            return
        # Ignore attributes inside code: syntax highlighting classes such as `comment` do not mark user comments.
        attributes = (
            parse_attributes(source)
            if source and not (self._inside["pre"] or self._inside["code"])
            else {}
        )
        role = classify_element(tag, attributes, self._inside)
        style = attributes.get("class", tag if tag == "section" else "")
        self._open.append(_Element(tag, role, style, len(self._lines), self._gaps[-1]))
        self._inside[tag] += 1
        self._inside[role] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        while self._inside[tag] and self._close() != tag:
            pass

    def finish(self) -> list[Line]:
        self._end_line()
        while self._open:
            self._close()
        return [
            line
            for gap, text in zip(self._gaps, self._lines, strict=False)
            for line in [*[Line()] * gap, text]
        ]

    def _end_line(self) -> None:
        if (
            self._parts
            and (text := _normalise_whitespace("".join(self._parts))).strip()
        ):
            in_article = self._inside[Role.ARTICLE] > 0
            is_title = (
                2 * len(text) > len(self.title)
                and text in self.title
                and self._is_in_heading()
            )
            is_headline = is_title or self._inside["h1"] > 0
            is_menu = 2 * self._n_linked > len(text) and not in_article
            base_prominence = 2 if in_article else min(self._inside[Role.MAIN], 1)
            self._lines.append(
                line := (
                    Line(text)
                    if is_menu
                    else Line(text, len(text), base_prominence + is_headline)
                )
            )
            self._gaps.append(0)
            stats = _LineStats(
                line.weight,
                is_headline,
                in_article,
                self._has_unlinked or is_headline or not self._n_linked,
            )
            self._tallies.append(
                _LineStats(*map(operator.add, self._tallies[-1], stats))
            )
        self._parts, self._n_linked, self._has_unlinked = [], 0, False

    def _is_in_heading(self) -> bool:
        return any(self._inside[tag] for tag in HEADING_TAGS)

    def _close(self) -> str:
        element = self._open.pop()
        self._inside[element.tag] -= 1
        self._inside[element.role] -= 1
        if (
            element.first_reply is not None
            and not self._tally_from(element.first_reply).n_headlines
        ):
            self._drop_from(element.first_reply, self._gaps[element.first_reply])
        if element.first_line < len(self._lines):
            self._settle(element)
        return element.tag

    def _settle(self, element: _Element) -> None:
        """Post-process a closed element's lines: drop boilerplate, mark comments, blank out menus and add margins."""
        start = element.first_line
        in_article = self._inside[Role.ARTICLE]
        stats = self._tally_from(start)
        n_lines = len(self._lines) - start
        if element.role in (Role.SUSPECT, Role.REPLIES) and not self._wraps_article(
            element, stats
        ):
            self._drop_from(start, element.gap_before)
            return
        if (
            element.tag in HEADING_TAGS
            and not stats.n_headlines
            and COMMENTS_HEADING.fullmatch(self._lines[start].text)
        ):
            if self._open[-1].first_reply is None:
                self._open[-1].first_reply = start
        elif element.tag in _MENU_TAGS and not stats.n_unlinked:
            if n_lines >= _MENU_LINES or (
                element.tag == "div" and not stats.n_declared
            ):
                self._lines[start:] = [SPACER] * n_lines
        if element.tag in CONTAINER_TAGS and not in_article:
            self._set_apart(element, stats)

    def _tally_from(self, start: int) -> _LineStats:
        return _LineStats(*map(operator.sub, self._tallies[-1], self._tallies[start]))

    def _drop_from(self, start: int, gap: int) -> None:
        self._lines[start:], self._gaps[start:], self._tallies[start + 1 :] = (
            [],
            [gap],
            [],
        )
        self._last_boxed = (0, 0)

    def _wraps_article(self, element: _Element, stats: _LineStats) -> bool:
        """Return whether a suspected boilerplate element actually wraps the article.

        It qualifies if it has enough text and a headline. At the top of a page, being a form or containing an article
        element can substitute for the headline.
        """
        is_form = element.tag == "form"
        is_long = stats.weight >= _WRAPPER_CHARS
        if stats.n_headlines:
            return is_long or (is_form and stats.n_declared > 0)
        prior_stats = self._tallies[element.first_line]
        is_at_top = (
            not (prior_stats.n_headlines or prior_stats.n_declared)
            and prior_stats.weight < _WRAPPER_CHARS
        )
        return (
            is_long
            and is_at_top
            and element.role is Role.SUSPECT
            and (is_form or stats.n_declared > 0)
        )

    def _set_apart(self, container: _Element, stats: _LineStats) -> None:
        """Add blank lines around a container, only once for nested containers with the same boundaries.

        No blank lines are left after the article's header or between adjacent containers with the same style.
        """
        boundaries = container.first_line, len(self._lines)
        is_single_line = boundaries[1] - boundaries[0] == 1
        if container.role is Role.ARTICLE or boundaries != self._last_boxed:
            margin = _WRAPPER_MARGIN if is_single_line else _BOX_MARGIN
            for boundary in boundaries:
                self._gaps[boundary] += (
                    _ARTICLE_MARGIN if container.role is Role.ARTICLE else margin
                )
        if (
            stats.n_headlines
            and (is_single_line or container.tag == "header")
            and container.role is not Role.ARTICLE
        ):
            self._gaps[-1] = 0
        if container.style and self._open[-1].last_box == (
            container.style,
            container.first_line,
        ):
            self._gaps[container.first_line] = 0
        self._open[-1].last_box, self._last_boxed = (
            container.style,
            len(self._lines),
        ), boundaries
