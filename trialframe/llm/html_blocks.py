"""Parse a web page into a sequence of leaves: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# In training pages, "1" labels an element as main text and "0" as boilerplate.
LABEL_ATTRIBUTE = "data-main"

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
# Python's int() raises on strings with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element."""

    tag: str
    parent: Element | None
    path: frozenset[str]
    """Tags and class, id and role tokens of this element and its ancestors."""
    label: bool
    n_chars: int = 0
    """Number of non-link characters in all descendant leaves."""


class Leaf(NamedTuple):
    """A run of text, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def read_leaves(html: str) -> list[Leaf]:
    """Return the non-empty leaves of a page in document order. Tolerates any malformed markup."""
    parser = _LeafParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", html))
    parser.close()
    return parser.leaves


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    unseen: bool
    linked: bool


class _LeafParser(HTMLParser):
    """HTML parser that tracks open elements and emits a leaf at each block boundary."""

    def __init__(self) -> None:
        super().__init__()
        self.leaves: list[Leaf] = []
        self._stack = [
            _OpenElement("", Element("", None, frozenset(), False), False, False)
        ]
        self._n_open: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        top, attributes = self._stack[-1], dict(attrs)
        hidden = (
            top.unseen
            or tag in NON_CONTENT_TAGS
            or bool(attrs)
            and _is_hidden(attributes)
        )
        if is_block and not hidden:
            self._end_leaf()
        if tag in VOID_TAGS:
            self.handle_data(" " * (tag == "br"))
            return
        block = _make_element(tag, attributes, top.block) if is_block else top.block
        self._stack.append(
            _OpenElement(tag, block, hidden, top.linked or "href" in attributes)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p" and not self._stack[-1].unseen:
            self._end_leaf()

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if top.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Treat any remaining buffered input as text, unless the page was truncated inside a tag.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_leaf()
        while len(self._stack) > 1:
            self._pop()

    def _end_implied(self, tag: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while (
            top := self._stack[-1]
        ).block.tag in tags_to_close and top.tag not in NON_CONTENT_TAGS:
            self.handle_endtag(top.block.tag)

    def _pop(self) -> str:
        tag, block, hidden, _ = self._stack[-1]
        if tag in BLOCK_TAGS and not hidden:
            self._end_leaf()
            block.parent.n_chars += block.n_chars
        self._stack.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_leaf(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].block
            link_chars = min(self._link_chars, len(text))
            element.n_chars += len(text) - link_chars
            self.leaves.append(Leaf(text, link_chars / len(text), element))
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _DISPLAY_NONE_PATTERN.search(attributes.get("style") or "")
    )


def _make_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    terms = {f"<{tag}>"}
    # Skip classes on <body>, such as "has-sidebar": they describe the whole page, not a section.
    if attributes and tag != "body":
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        terms.update(map(str.lower, _NAME_PART_PATTERN.findall(names)))
    label = (
        attributes[LABEL_ATTRIBUTE] == "1"
        if LABEL_ATTRIBUTE in attributes
        else parent.label
    )
    return Element(
        tag, parent, parent.path if terms <= parent.path else parent.path | terms, label
    )
