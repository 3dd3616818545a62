"""Parse HTML into blocks of visible text, each associated with its containing element."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Class and id tokens that identify ads and promotions, which may also appear inline.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising newsletter promo sponsor sponsored subscribe".split()
)

# Split off numeric suffixes. Embedded digits indicate a generated name, which stays one token.
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z](?:\d*[a-z])*|\d[a-z\d]*|[A-Z]+")
# Modifier classes such as "has-sidebar" or "category-social" don't identify an element's role.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
# Python raises an error when parsing an integer with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens of its class, id and role attributes."""

    tag: str = ""
    names: frozenset[str] = frozenset()
    parent: "Element | None" = None
    child_tags: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A block of whitespace-normalized text, with the number of characters inside links."""

    element: Element
    text: str
    n_linked: int


def parse_blocks(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return elements (body first) and text blocks in document order, excluding inline ads."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    """An entry in the open tag stack, with the element that its text belongs to."""

    tag: str
    element: Element
    unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element()], []
        self._open = [_OpenTag("", self.elements[0], False)]
        self._n_open = Counter()
        self._pieces = []
        self._n_linked = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in _INLINE_TAGS or tag in _IGNORED_TAGS:
            is_ignored = is_ignored or not ADVERT_NAMES.isdisjoint(
                _extract_name_tokens(attributes)
            )
            if tag not in _VOID_TAGS and (is_ignored or self._n_open[tag]):
                self._push(_OpenTag(tag, self._open[-1].element, True))
            return
        self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        _, parent, is_parent_ignored = self._open[-1]
        parent.child_tags.append(tag)
        self.elements.append(Element(tag, _extract_name_tokens(attributes), parent))
        self._push(_OpenTag(tag, self.elements[-1], is_ignored or is_parent_ignored))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block()
        if tag in ("a", "li"):
            self._in_link = False
        while self._n_open[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _push(self, open_tag: _OpenTag) -> None:
        self._open.append(open_tag)
        self._n_open[open_tag.tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(TextBlock(self._open[-1].element, text, self._n_linked))
        self._pieces, self._n_linked = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    token_lists = (
        [t.lower() for t in _NAME_TOKEN_PATTERN.findall(label) if not t.isdigit()]
        for label in labels
    )
    return frozenset(
        t
        for tokens in token_lists
        if _MODIFIER_WORDS.isdisjoint(tokens)
        for t in tokens
    )
