"""Classify HTML elements into content and boilerplate roles based on their tags and attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import IntEnum, auto

# Void tags (no content), layout containers, block tags (break a line) and boilerplate tags (never contain the article).
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu ol p "
    "pre summary table th tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Tags whose class and id are ignored: on page-level tags they describe page state, and on headings they echo the text.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_NAME_EXEMPT_TAGS = {"html", "body", "main", *HEADING_TAGS}

# Words in a class, id or role that indicate boilerplate. Stems also match inside longer words.
_BOILERPLATE_WORDS = set(
    "ad adbox ads adsbygoogle adslot alert announcement aside complementary consent contentinfo copyright dialog "
    "disclaimer foot gdpr legal login masthead modal nav notice pager pagination popup promo recommended related "
    "search share sharing side signup social subscribe toolbar topbar widget".split()
)
_BOILERPLATE_STEM = re.compile(
    r"advert|banner|breadcrumb|cookie|footer|menu|nav(?:bar|igation|$)|newsletter|sidebar|sponsor"
)

# Words and headings that indicate a user comment section.
_COMMENTS_WORD = re.compile(
    r"comment(?!ary)|^(?:discussion|disqus|replies|reply|respond|responses)$"
)
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|reply|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Names that identify the article or the main content area around it.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?", re.IGNORECASE
)
_MAIN_NAME = re.compile(r"main|(?:main[-_]?)?content", re.IGNORECASE)

# Modifiers such as `has-sidebar`, `tag-cookies` and `comments-open` describe an element but do not indicate its role.
_MODIFIER_NAME = re.compile(
    r"(?:has|no|with|without|category|tag)[-_]|comments[-_](?:open|closed|enabled|disabled)$"
)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(IntEnum):
    """An element's role. `FURNITURE` is boilerplate; `SUSPECT` and `REPLIES` probably are, but may wrap the article."""

    PLAIN = auto()
    LINK = auto()
    FURNITURE = auto()
    SUSPECT = auto()
    REPLIES = auto()
    MAIN = auto()
    ARTICLE = auto()


def parse_attributes(source: str) -> dict[str, str]:
    """Parse the attributes of a start tag."""
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


def classify_element(
    tag: str, attributes: dict[str, str], ancestor_counts: Mapping[str | Role, int]
) -> Role:
    """Classify an element from its tag, its attributes and its number of ancestors with each tag and role."""
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return Role.FURNITURE
    if tag in _NAME_EXEMPT_TAGS:
        return Role.MAIN if tag == "main" else Role.PLAIN
    names = [
        name
        for key in ("class", "id", "role", "itemprop")
        for name in attributes.get(key, "").split()
    ]
    words = {
        word.lower()
        for name in names
        if not _MODIFIER_NAME.match(name)
        for word in _split_identifier(name)
    }
    is_site_level = not (
        ancestor_counts[Role.ARTICLE]
        or ancestor_counts["main"]
        or words & _ARTICLE_WORDS
    )
    if (tag == "header" or "header" in words) and is_site_level:
        return Role.FURNITURE if tag == "header" else Role.SUSPECT
    if (tag == "article" and ancestor_counts["article"]) or any(
        map(_COMMENTS_WORD.search, words)
    ):
        return Role.REPLIES if tag in BLOCK_TAGS else Role.FURNITURE
    is_aria_hidden = attributes.get("aria-hidden") == "true"
    if (
        tag == "form"
        or is_aria_hidden
        or words & _BOILERPLATE_WORDS
        or any(map(_BOILERPLATE_STEM.search, words))
    ):
        return Role.SUSPECT if tag in BLOCK_TAGS else Role.FURNITURE
    if tag == "a" and "href" in attributes:
        return Role.LINK
    if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names)):
        return Role.ARTICLE
    return Role.MAIN if any(map(_MAIN_NAME.fullmatch, names)) else Role.PLAIN


def _split_identifier(name: str) -> list[str]:
    return re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
