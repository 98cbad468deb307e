"""Parse HTML into a tree of layout elements and the text blocks they contain."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Container tags always create a tree node; paragraph tags only if they have an id, class or role.
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header main "
    "menu nav ol section table td ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
# The content of ignored tags is never rendered as text. Void tags have no content.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open tags that each start tag implicitly closes. All other block tags close only <p>.
_IMPLIED_END_TAGS = {
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Tags and id/class/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS

# Unclosed constructs match to the end of the page, so no input causes backtracking.
_IN_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""
    <(?: !--.*?(?:-->|\Z)
       | [!?][^>]*+>?
       | (?P<raw>script|style|textarea|title)(?=[\s>]){_IN_TAG}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
       | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_IN_TAG})>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects string-to-int conversions with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def digest(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of ``text`` that fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


@dataclass
class Element:
    """A layout element. Elements with the same ``path`` share a node in the site's style tree."""

    tag: str
    label: str
    path: int
    parent: int | None = None
    furniture: bool = False
    layout: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A text block with its element index, innermost block tag and link text length."""

    text: str
    element: int
    tag: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    element: int
    unseen: bool
    linked: bool


class Page:
    """A parsed page: ``elements`` (parents before children) and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", "body", 0)]
        self.blocks = []
        self._open = [_OpenElement("", "", 0, False, False)]
        self._open_tags = defaultdict(int)
        self._pieces = []
        self._linked = 0
        self._namesakes = defaultdict(int)
        position = int(html.startswith("\ufeff"))
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position, (_, closing, tag, attributes) = match.end(), match.groups()
            if tag and not closing:
                self._start(tag.lower(), attributes)
            if tag and (closing or (attributes.endswith("/") and tag != "a")):
                self._end(tag.lower())
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if (
            (is_block or tag in ("br", "hr"))
            and self._pieces
            and not self._open[-1].unseen
        ):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while is_block and self._open[-1].block_tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._end(self._open[-1].block_tag)

        parent = self._open[-1]
        names, is_hidden, is_link = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            names and _has_boilerplate_keyword(names)
        )
        is_ignored = (
            tag in _IGNORED_TAGS or is_hidden or (is_boilerplate and not is_block)
        )
        if is_block or is_ignored or is_link or self._open_tags[tag]:
            creates_node = tag in _CONTAINER_TAGS or (is_block and names)
            element = (
                self._add_element(tag, names, is_boilerplate)
                if creates_node
                else parent.element
            )
            block_tag = tag if is_block or tag in _IGNORED_TAGS else parent.block_tag
            state = (parent.unseen or is_ignored, parent.linked or is_link)
            self._open.append(_OpenElement(tag, block_tag, element, *state))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._pieces and not self._open[-1].unseen:
            self._end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            text = (
                unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._open[-1].linked else 0

    def _add_element(self, tag: str, names: str, is_boilerplate: bool) -> int:
        parent = self._open[-1].element
        label = f"{tag} {_SERIAL_NUMBER.sub('', names)}".strip()
        self.elements[parent].layout.append(label)
        self._namesakes[parent, label] += 1
        path = digest(
            f"{label} {self._namesakes[parent, label]}", self.elements[parent].path
        )
        self.elements.append(Element(tag, label, path, parent, is_boilerplate))
        return len(self.elements) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        current = self._open[-1]
        if text:
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                Block(text, current.element, current.block_tag, link_chars)
            )
        self._pieces, self._linked = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return a tag's joined id, classes and role, whether it is hidden, and whether it is a link."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(filter(None, map(values.get, ("id", "class", "role"))))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return names, is_hidden, "href" in values


def _has_boilerplate_keyword(names: str) -> bool:
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if not words.isdisjoint(("article", "entry", "post", "story")):
        words.discard("header")
    return not words.isdisjoint(_BOILERPLATE_KEYWORDS)
