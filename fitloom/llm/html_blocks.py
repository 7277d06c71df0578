"""Lenient HTML parser that produces an element tree and its text blocks.

Parsing is single-pass and non-recursive, so pages of any length and depth are safe. As in a browser, missing
end tags are implied, unmatched ones are ignored, and an unterminated tag or comment runs to the end of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Element categories with special layout or parsing rules in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements that wrap the whole page; the root has an empty tag name.
PAGE_TAGS = frozenset(["", "body", "html"])
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``box`` is the element itself if it is block-level, else its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    box: Element | None = None
    in_link: bool = False

    def ancestry(self) -> Iterator[Element]:
        """Yield this element, then each of its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class TextRun(NamedTuple):
    """Decoded text between two tags, with its containing element."""

    element: Element
    text: str


class Page(NamedTuple):
    """A parsed page: its elements in document order (root at index 0) and blocks of text runs between line breaks."""

    elements: list[Element]
    blocks: list[list[TextRun]]

    def children(self) -> defaultdict[Element | None, list[Element]]:
        """Map each element to its children, in document order."""
        children = defaultdict(list)
        for element in self.elements:
            children[element.parent].append(element)
        return children

    def roll_up(self, counts: Iterable[tuple[Element, int]]) -> Counter:
        """Sum the given counts over each element's subtree, including the element itself."""
        totals = Counter()
        for element, count in counts:
            totals[element] += count
        for element in reversed(self.elements):
            if element.parent and element in totals:
                totals[element.parent] += totals[element]
        return totals


class _PageBuilder:
    """Builds a ``Page`` from tag and text events, tracking the stack of open elements."""

    def __init__(self) -> None:
        self.current = Element("", {}, None)
        self.current.box = self.current
        self.page = Page([self.current], [[]])
        self.open_tags = Counter()

    def add_text(self, text: str) -> None:
        if text and (self.page.blocks[-1] or not text.isspace()):
            self.page.blocks[-1].append(TextRun(self.current, _decode_entities(text)))

    def break_line(self) -> None:
        if self.page.blocks[-1]:
            self.page.blocks.append([])

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS and self.current.box.tag == "p":
            self.end("p")
        while (
            container := self.current if tag == "a" else self.current.box
        ).tag in IMPLIED_END_TAGS.get(tag, ()):
            self.end(container.tag)
        if tag in BLOCK_TAGS or tag == "br":
            self.break_line()
        if tag in VOID_TAGS or (
            attribute_text.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name.lower(): _normalize_attribute_value("".join(value))
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        element = Element(tag, attributes, self.current)
        element.box = element if tag in BLOCK_TAGS else self.current.box
        element.in_link = self.current.in_link or (tag == "a" and "href" in attributes)
        self.page.elements.append(element)
        self.open_tags[tag] += 1
        self.current = element

    def end(self, tag: str) -> None:
        if tag in HEADINGS and self.current.box.tag in HEADINGS:
            tag = self.current.box.tag
        previous_box = self.current.box
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag = self.current.tag
            self.open_tags[closed_tag] -= 1
            self.current = self.current.parent
        if self.current.box is not previous_box or tag in ("p", "br"):
            self.break_line()


def _normalize_attribute_value(value: str) -> str:
    """Lowercase an attribute value, converting camelCase to kebab-case."""
    return re.sub("(?<=[a-z])(?=[A-Z])", "-", value).lower()


def _decode_entities(text: str) -> str:
    """Decode HTML character references. Overlong decimal references become the Unicode replacement character."""
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text


def parse_page(source: str) -> Page:
    """Parse an HTML page, skipping comments, declarations and raw text elements such as scripts and styles."""
    builder = _PageBuilder()
    position = 0
    while markup := _MARKUP.search(source, position):
        builder.add_text(source[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attribute_text = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            if not attribute_text.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(source, position).end()
        elif tag:
            builder.start(tag, attribute_text)
    builder.add_text(source[position:])
    return builder.page
