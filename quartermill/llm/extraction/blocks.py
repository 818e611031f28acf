"""Parse possibly malformed HTML into blocks of visible text and their containing elements."""

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches comments, elements whose content is not page text, tags, and declarations. Each may be truncated.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|iframe|noscript|noframes)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\b[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_INLINE_BOILERPLATE = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|adsby\w+|sponsored|sr-only|visually-hidden)(?!\S)"
)
_OVERSIZED_NUMERIC_ENTITY = re.compile(r"&#\d{100,};?")

# HTML element categories.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADINGS, HEADINGS),
}


class Element(NamedTuple):
    """A block-level element. ``names`` holds its classes and roles, ``anchor`` its id, ``parent`` its parent's index."""

    tag: str
    names: str
    anchor: str
    parent: int


class Block(NamedTuple):
    """A run of text. ``linked`` counts its link characters; ``steps`` is its tree distance from the previous block."""

    text: str
    linked: int
    element: int
    steps: int


@dataclass
class Page:
    """Elements and blocks in document order. The first element is the document root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "", "", 0)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse a page into text blocks, decoding entities and collapsing whitespace."""
    builder = _PageBuilder()
    leading_text, *parts = _MARKUP.split(html.removeprefix("\ufeff"))
    builder.text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    return builder.page


class _PageBuilder:
    """Builds a ``Page`` by tracking open block-level elements, plus inline elements that are links or hide text."""

    def __init__(self) -> None:
        self.page = Page()
        # Stack of (tag, element index). The index is None for hidden elements and their descendants.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._linked = self._link_depth = 0
        self._last_depth = self._least_depth = 1
        self._after_break = False

    def text(self, text: str) -> None:
        if self._open[-1][1] is None:
            return
        if "&" in text:
            text = unescape(_OVERSIZED_NUMERIC_ENTITY.sub("\ufffd", text))
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._link_depth:
            self._linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._start_element(tag, attributes)
            if attributes[-2:] in ("/", " /", '"/', "'/"):
                self.end(tag)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        element = self._open[-1][1]
        depth = len(self._open)
        if element is None or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            tree_distance = self._last_depth + depth - 2 * self._least_depth
            self.page.blocks.append(
                Block(text, min(self._linked, len(text)), element, tree_distance)
            )
            self._last_depth = self._least_depth = depth
        self._pieces, self._linked, self._after_break = [], 0, False

    def _start_element(self, tag: str, attributes: str) -> None:
        names, anchor, is_hidden, is_link = (
            _parse_attributes(attributes) if attributes else ("", "", False, False)
        )
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or (tag in _INLINE_TAGS and _INLINE_BOILERPLATE.search(names))
        )
        if tag == "a" and is_link:
            self._link_depth = len(self._open)
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.end_block()
        parent = self._open[-1][1]
        if is_hidden or parent is None:
            self._open.append((tag, None))
        elif tag in _INLINE_TAGS:
            return
        else:
            self._open.append((tag, len(self.page.elements)))
            self.page.elements.append(Element(tag, names, anchor, parent))
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _close(self) -> str:
        self.end_block()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _parse_attributes(attributes: str) -> tuple[str, str, bool, bool]:
    """Return an element's class and role names, its id, whether it is hidden, and whether it has an ``href``."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [values[name] for name in ("class", "role", "itemprop") if name in values]
    names += [name for name in values if name.startswith("data-ad-")]
    anchor = values.get("id") or values.get("aria-label", "")
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    return (
        _to_kebab_case(" ".join(names)),
        _to_kebab_case(anchor),
        bool(is_hidden),
        "href" in values,
    )


def _to_kebab_case(names: str) -> str:
    return _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
