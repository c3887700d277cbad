"""Parse stored HTML into an element tree that supports XPath queries such as `td/img[@class='x']`.

A site's pages reuse a small set of tags, and the standard library's parser is the bottleneck. Pages are
therefore tokenised into tags and text with a regex, and each distinct tag is parsed once and cached.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

# HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

MARKUP_PATTERN = re.compile(
    r"""( <!-- .*? (?:-->|\Z)
        | <script\b .*? (?:</script\s*>|\Z)
        | <style\b .*? (?:</style\s*>|\Z)
        | <[a-z/!?] (?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+ >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
HIDDEN_MARKUP_PATTERN = re.compile(r"<(?:[!?]|script\b|style\b)", re.IGNORECASE)
MAX_CACHED_TAGS = 20_000
MAX_CACHED_TAG_LENGTH = 300


class HtmlTreeParser(HTMLParser):
    """An HTML parser that can be reused across pages. Comments, scripts and styles become empty elements."""

    def __init__(self) -> None:
        super().__init__()
        self._known: dict[str, tuple[str | None, dict, str | None]] = {}

    def read(self, html: str | None) -> Element:
        """Parse a page into an element tree, decoding entities. Returns an empty tree if parsing fails."""
        try:
            return self._build(html or "")
        except (AssertionError, ValueError):
            return Element("page")

    def _build(self, html: str) -> Element:
        """Build the tree, ignoring unmatched end tags. An end tag also closes any open descendants."""
        builder, open_tags = TreeBuilder(), []
        root = builder.start("page", {})
        tokens = MARKUP_PATTERN.split(html)
        for text, markup in zip(tokens[::2], [*tokens[1::2], "<!---->"]):
            if text:
                builder.data(unescape(text))
            start_tag, attributes, end_tag = self._known.get(markup) or self._interpret(
                markup
            )
            if start_tag:
                builder.start(start_tag, attributes)
                open_tags.append(start_tag)
            if end_tag and end_tag in open_tags:
                while open_tags[-1] != end_tag:
                    builder.end(open_tags.pop())
                builder.end(open_tags.pop())
        return root

    def _interpret(self, markup: str) -> tuple[str | None, dict, str | None]:
        """Parse a markup token into (start tag, attributes, end tag), caching the result for short tokens."""
        self._meaning = ("hidden", {}, "hidden")
        if not HIDDEN_MARKUP_PATTERN.match(markup):
            self.reset()
            self.feed(markup)
        if len(self._known) >= MAX_CACHED_TAGS:
            self._known.clear()
        if len(markup) <= MAX_CACHED_TAG_LENGTH:
            self._known[markup] = self._meaning
        return self._meaning

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._meaning = (tag, dict(attrs), tag if tag in VOID_TAGS else None)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self._meaning = (tag, dict(attrs), tag)

    def handle_endtag(self, tag: str) -> None:
        self._meaning = (None, {}, tag)


def get_text(element: Element | None) -> str | None:
    """Return all text inside an element, trimmed, or None if the element is missing."""
    return None if element is None else "".join(element.itertext()).strip()


def get_attribute(element: Element | None, name: str) -> str | None:
    """Return a trimmed attribute value, or None if the element or attribute is missing."""
    value = None if element is None else element.get(name)
    return value and value.strip()


def get_text_lines(element: Element, without: Element | None) -> list[str]:
    """Return an element's trimmed, non-blank text nodes, excluding those in the child `without`."""

    def iter_text_nodes() -> Iterator[str]:
        yield element.text or ""
        for child in element:
            if child is not without:
                yield from child.itertext()
            yield child.tail or ""

    return [line for line in map(str.strip, iter_text_nodes()) if line]
