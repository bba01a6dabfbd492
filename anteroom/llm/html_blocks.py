"""Parse HTML into text blocks in a single pass, tolerating unclosed and unmatched tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by their effect on text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup hr legend main menu
    nav ol section table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset("body head html".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<raw>script|style|title|textarea|iframe|noframes)(?=[\s>]) .*? (?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings. Truncating is safe because eight digits exceed the largest code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between two block boundaries, with its enclosing ``tag`` and the fraction of its characters inside links.

    ``shared_depth`` is the number of ancestor elements shared with the previous block.
    """

    text: str
    tag: str
    link_density: float
    shared_depth: int


@dataclass(eq=False)
class Element:
    """An element spanning blocks ``start`` to ``stop`` (exclusive). ``box`` is its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    box: "Element | None"
    is_block: bool
    hidden: bool
    start: int
    stop: int = 0


class Page:
    """A page's visible ``blocks`` and block-level ``elements``, in document order. The first element is the root."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None, True, False, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._shared_depth = 0
        self._after_break = False

        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["tag"] and (tag := markup["tag"].lower()) not in _IGNORED_TAGS:
                if markup["end"]:
                    self._end(tag)
                else:
                    self._start(tag, markup["attributes"])
        self._add_text(html[offset:])
        while self._open:
            self._close_innermost()

    @property
    def _box(self) -> Element:
        innermost = self._open[-1]
        return innermost if innermost.is_block else innermost.box

    def _add_text(self, text: str) -> None:
        if self._open[-1].hidden:
            return
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if self._open_tags["a"]:
            self._link_chars += sum(map(len, text.split()))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag == "a":
            self._end("a")
        while (
            tag in _BLOCK_TAGS
            and not self._in_unread()
            and self._box.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            self._end(self._box.tag)

        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        parent = self._open[-1]
        # Treat custom elements (hyphenated tag names) as block-level unless they are inside a paragraph.
        is_block = not parent.hidden and (
            tag in _BLOCK_TAGS or ("-" in tag and self._box.tag not in PARAGRAPH_TAGS)
        )
        if is_block:
            self._end_block()
        self._open.append(
            Element(
                tag,
                attributes,
                self._box,
                is_block,
                hidden or parent.hidden,
                len(self.blocks),
            )
        )
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(self._open[-1])

    def _in_unread(self) -> bool:
        return self._open[-1].hidden and not self._box.hidden

    def _end(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its descendants. Inline formatting tags cannot close a block."""
        closes_blocks = (
            tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a" or "-" in tag
        )
        if tag == "p" and not self._open[-1].hidden:
            self._end_block()
        while self._open_tags[tag] and (closes_blocks or not self._open[-1].is_block):
            if self._close_innermost().tag == tag:
                break

    def _close_innermost(self) -> Element:
        if self._open[-1].is_block:
            self._end_block()
        element = self._open.pop()
        element.stop = len(self.blocks)
        self._open_tags[element.tag] -= 1
        if element.is_block:
            self._shared_depth = min(self._shared_depth, len(self._open) - 1)
        return element

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            depth = len(self._open) - 1
            self.blocks.append(
                Block(text, self._box.tag, link_density, min(self._shared_depth, depth))
            )
            self._shared_depth = depth
        self._pieces, self._link_chars, self._after_break = [], 0, False
