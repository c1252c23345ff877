"""Fault-tolerant HTML parser that splits a page into text blocks linked to their DOM elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# HTML tags grouped by parsing and layout behaviour.
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICIT_TAGS = {"html", "head", "body"}
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright"
    " dialog discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-zA-Z]))[^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python cannot parse integers with thousands of digits, so numeric references are truncated to
# eight digits, which is already outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A DOM element.

    ``surrounds`` is its boilerplate level: 2 if it is hidden or has a boilerplate tag, 1 if it is a
    form or only its class, id or role indicates boilerplate, and 0 otherwise.
    """

    tag: str
    parent: Element | None
    depth: int = 0
    surrounds: int = 0


@dataclass(eq=False)
class Block:
    """Text between two block-level tags, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page: block-level elements in pre-order and text blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", None)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse an HTML page, inferring missing end tags and ignoring unmatched ones."""
    builder = _PageBuilder()
    for text, tag, attributes in _tokenize(source):
        if text:
            builder.add_text(text)
        if tag and tag not in _IMPLICIT_TAGS:
            builder.end(tag) if attributes is None else builder.start(tag, attributes)
    builder.end_block()
    return builder.page


def _tokenize(source: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(text, next_tag, attributes)`` tuples. ``attributes`` is None for end tags."""
    position = 0
    while match := _MARKUP.search(source, position):
        tag = (match[2] or "").lower()
        text = source[position : match.start()]
        position = match.end()
        if tag in _END_TAG_PATTERNS and not match[1] and not match[3].endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(source, position).start()
        yield text, "" if tag in _END_TAG_PATTERNS else tag, (
            None if match[1] else match[3]
        )
    yield source[position:], "", None


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        # Open tags, each paired with the block-level element that contains its text.
        self._stack = [("body", self.page.elements[0])]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        if self._open["a"]:
            self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            self._texts.append(" " if tag in ("br", "hr") else "")
            return
        effective_tag, boilerplate_level = _classify_element(tag, attributes)
        if tag not in _INLINE_TAGS and tag not in ("button", "label", "select", "svg"):
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.end(self._element.tag)
        element = self._element
        if tag not in _INLINE_TAGS or boilerplate_level:
            self.end_block()
            element = Element(
                effective_tag, element, element.depth + 1, boilerplate_level
            )
            self.page.elements.append(element)
        self._stack.append((tag, element))
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open[tag]:
            self._texts.append(" " if tag in ("br", "p") else "")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._element is not self._stack[-2][1]:
                self.end_block()
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.page.blocks.append(
                Block(self._element, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    @property
    def _element(self) -> Element:
        return self._stack[-1][1]


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's effective tag, based on its role, and its boilerplate level."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role")
    effective_tag = (
        role if role in ("article", "main") and tag in ("div", "section") else tag
    )
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return effective_tag, 2
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = set(map(str.lower, _NAME_WORD.findall(names)))
    if tag in _INLINE_TAGS:
        words.discard("comment")
    return effective_tag, int(tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS))
