"""Parse possibly malformed HTML into text blocks and a tree of their enclosing block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
    """.split())

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that contain code, controls or fallback content rather than prose.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus
    footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice notices notification pager
    pagination popup promo promoted recommended related replies reply respond search share sharing sidebar sidenav
    signup social sponsor sponsored submenu subnav subscribe toolbar topbar topnav trending widget widgets
    """.split())

# Classes with these prefixes describe an element's state or topic rather than its role.
_MODIFIER_PREFIXES = (
    "category-",
    "comments-closed",
    "comments-open",
    "has-",
    "no-",
    "tag-",
    "with-",
    "without-",
)

# Maps each element whose end tag may be omitted to the start tags that implicitly close it.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(_HEADINGS, _HEADINGS | {"p"})

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None = None
    classes: str = ""
    is_furniture: bool = False

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADINGS


@dataclass(slots=True)
class TextBlock:
    element: Element
    text: str
    link_chars: int


def parse_outline(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block-level elements and visible text blocks in document order. The first element is the root."""
    parser = _OutlineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    # close() would emit a truncated trailing tag or comment as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("root")], []
        self._current = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._unread = self._link_chars = 0
        self._in_link = False
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self.handle_endtag(self._current.tag)
            self.end_block()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = bool(attributes) and _is_hidden(attributes)
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            bool(attributes) and _has_boilerplate_name(attributes)
        )
        if tag in _BLOCK_TAGS:
            self._current = Element(
                tag, self._current, attributes.get("class", ""), is_boilerplate
            )
            self.elements.append(self._current)
        elif tag == "a":
            self.handle_endtag("a")
            self._in_link = "href" in attributes
        # Keep link text regardless of its class, since it is part of the surrounding sentence.
        is_skipped = (
            tag in _SKIPPED_TAGS
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS and tag != "a")
        )
        self._open.append((tag, is_skipped))
        self._open_counts[tag] += 1
        self._unread += is_skipped

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Inline formatting tags never close a block."""
        closes_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_counts[tag] and (
            closes_blocks or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag, was_skipped = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._unread -= was_skipped
            self._in_link &= closed_tag != "a"
            if closed_tag in _BLOCK_TAGS:
                self._current = self._current.parent
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises an error for all but a few keywords."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        has_hidden_attr or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = (
        name
        for attribute in ("class", "id", "role")
        for name in attributes.get(attribute, "").split()
    )
    words = (
        word
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _NAME_WORD.findall(name)
    )
    return any(word.lower() in _BOILERPLATE_WORDS for word in words)
