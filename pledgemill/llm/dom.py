"""Parse HTML, even if malformed, into a tree of block elements and their visible text."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags hold content and vary in number per article; layout tags define the page structure.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address summary".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset details center menu".split()
)
_BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | _LAYOUT_TAGS

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object audio video dialog "
    "button select textarea".split()
)
# Class tokens that mark an inline element as an ad or as screen-reader-only content.
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adsbygoogle sponsor sponsored promo share sr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Maps each start tag to the elements it implicitly closes when their end tag is omitted.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_PAGE_STATE_PATTERN = re.compile(r"(?:has|with|without|no|is|tag|category)[-_]")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Za-z]{2,}[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; such character references are invalid anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
# As in browsers, elements beyond this depth are flattened into their parent. Their text is kept.
_MAX_DEPTH = 128


class ElementLabel(NamedTuple):
    """An element's tag, its class and role tokens (`kind`), and its ID tokens (`name`)."""

    tag: str
    kind: frozenset[str] = frozenset()
    name: frozenset[str] = frozenset()


class TextBlock(NamedTuple):
    """A run of text between two block boundaries, with whitespace collapsed."""

    order: int
    text: str
    link_chars: int

    @property
    def plain_chars(self) -> int:
        """The number of non-link characters, excluding space and pipe separators between links."""
        n_separators = (
            self.text.count(" ") + self.text.count("|") if self.link_chars else 0
        )
        return max(len(self.text) - self.link_chars - n_separators, 0)


@dataclass(slots=True)
class Element:
    """A block element with its direct child elements and text blocks."""

    label: ElementLabel
    children: list["Element"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page and return its root, skipping scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHARREF_PATTERN.sub("�", html))
    builder.close()
    builder.end_block()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Element(ElementLabel("body"))
        self._open = [self.root]
        self._pieces: list[str] = []
        self._n_blocks = self._link_chars = 0
        self._in_link = False
        self._skipped: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self._skipped == [tag] and (tag == "p" or tag in _IMPLICIT_END_TAGS):
            self._skipped.clear()
        if self._skipped:
            if tag not in _VOID_TAGS and len(self._skipped) < _MAX_DEPTH:
                self._skipped.append(tag)
            return
        attributes = dict(attrs)
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag in _NON_CONTENT_TAGS or _is_hidden(attributes):
            self._skipped.append(tag)
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, attributes)
        elif _tokenize_attribute(attributes.get("class")) & _INLINE_BOILERPLATE_WORDS:
            self._skipped.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag):
        if tag in self._skipped:
            while self._skipped.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].label.tag == tag:
                    # Closing an element also closes any unclosed descendants.
                    del self._open[depth:]
                    self._skipped.clear()
                    break

    def handle_data(self, data):
        if not self._skipped:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data)

    def parse_marked_section(self, i, report=1):
        """Treat `<![` as the start of a comment, as browsers do. The base class may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        """Flush the buffered text to the innermost open element."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = TextBlock(
                    self._n_blocks, text, min(self._link_chars, len(text))
                )
                self._open[-1].blocks.append(block)
                self._n_blocks += 1
            self._pieces, self._link_chars = [], 0

    def _start_element(self, tag: str, attributes: dict[str, str | None]):
        self.end_block()
        to_close = _IMPLICIT_END_TAGS.get(tag, ())
        while (
            (top := self._open[-1].label.tag) == "p"
            or top in HEADING_TAGS
            or top in to_close
        ):
            self._open.pop()
        if len(self._open) < _MAX_DEPTH:
            kind = _tokenize_attribute(attributes.get("class")) | _tokenize_attribute(
                attributes.get("role")
            )
            element = Element(
                ElementLabel(tag, kind, _tokenize_attribute(attributes.get("id")))
            )
            self._open[-1].children.append(element)
            self._open.append(element)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


@lru_cache(1024)
def _tokenize_attribute(attribute: str | None) -> frozenset[str]:
    """Split a value like `post-17 sideBar` into lowercase tokens, dropping page-specific numbers.

    Classes such as `has-sidebar` describe the page rather than the element, and are skipped.
    Generated names such as `c3ad9f` are kept intact to avoid spurious keyword matches.
    """
    tokens = set()
    for name in (attribute or "").split():
        if not _PAGE_STATE_PATTERN.match(name):
            for part in re.findall(r"[A-Za-z0-9]+", name):
                word_match = _ATTRIBUTE_WORD_PATTERN.fullmatch(part)
                tokens.update(
                    re.findall(r"[A-Z]?[a-z]+|[A-Z]+", part) if word_match else [part]
                )
    return frozenset(token.lower() for token in tokens if not token.isdigit())
