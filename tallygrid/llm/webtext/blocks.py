"""Parse an HTML page into a flat list of text blocks, split at block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories based on the HTML standard. Non-inline text elements are block boundaries.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style"
    " svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Python rejects integer strings with thousands of digits, so long numeric entities are truncated.
# Eight significant digits are enough to keep an out-of-range code point invalid.
_LONG_NUMERIC_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that can contain blocks. ``names`` holds its ID, classes and role."""

    tag: str
    names: str = ""
    parent: "Element | None" = field(default=None, repr=False)
    is_shown: bool = True


@dataclass(frozen=True, slots=True)
class Block:
    """Whitespace-normalized visible text, with its link character count and containing element."""

    text: str
    link_chars: int
    element: Element

    @property
    def n_words(self) -> int:
        """Word count, with a minimum of one per ten characters for scripts without spaces."""
        return max(self.text.count(" ") + 1, len(self.text) // 10)

    @property
    def link_density(self) -> float:
        """Fraction of non-space characters that are inside links."""
        return self.link_chars / (len(self.text) - self.text.count(" "))


def flatten(html: str) -> tuple[list[Block], list[Element]]:
    """Parse a page into blocks and elements in document order, tolerating malformed HTML."""
    parser = _BlockParser()
    parser.feed(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html).removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._holder = self._current
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self._in_link = "href" in attributes
        elif _is_block_boundary(tag):
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
        is_visible = tag not in NON_TEXT_TAGS and not _is_hidden(attributes)
        if tag not in VOID_TAGS and not (
            tag in INLINE_TAGS and is_visible and self._current.is_shown
        ):
            names = " ".join(
                attributes.get(name, "") for name in ("id", "class", "role")
            )
            self._current = Element(
                tag, names, self._current, is_visible and self._current.is_shown
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if _is_block_boundary(tag) and (self._open[tag] or tag == "p"):
            self.end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._current.is_shown:
            self._texts.append(data)
            self._holder = self._current
            self._after_break &= data.isspace()
            if self._in_link:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class raises on unknown types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(Block(text, self._link_chars, self._holder))
            # Reset so that an unclosed <a> does not mark the rest of the page as link text.
            self._in_link = False
        self._texts, self._link_chars, self._after_break = [], 0, False

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = self._current.is_shown

    def _pop(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _is_block_boundary(tag: str) -> bool:
    return tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
